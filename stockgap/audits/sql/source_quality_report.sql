SELECT
    table_name,
    ddate,
    count(*) AS row_count,
    count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (invalid) AS invalid_rows
FROM (
    SELECT
        'stock_snapshots' AS table_name,
        snapshot_ts::DATE AS ddate,
        row_number() OVER (
            PARTITION BY
                snapshot_ts, similars_code, depts, storage_code, goods_groups, amount, reserve
        ) AS copy_no,
        amount IS NULL OR reserve IS NULL AS has_null,
        amount < 0 OR reserve < 0 OR reserve > amount AS invalid
    FROM stock_snapshots
    UNION ALL
    SELECT
        'buffer_targets',
        ddate,
        row_number() OVER (PARTITION BY ddate, similars_code, buf_sign, buffer_cfo, buffer_ufo),
        buf_sign IS NULL OR buffer_cfo IS NULL OR buffer_ufo IS NULL,
        buffer_cfo < 0 OR buffer_ufo < 0 OR buf_sign NOT IN ('DB', 'DB APT', 'Symphony')
    FROM buffer_targets
    UNION ALL
    SELECT
        'purchase_lists',
        create_date::DATE,
        row_number() OVER (PARTITION BY create_date, similars_code, sign_defecture),
        similars_code IS NULL OR sign_defecture IS NULL,
        sign_defecture NOT IN (0, 1)
    FROM purchase_lists
)
GROUP BY ALL
