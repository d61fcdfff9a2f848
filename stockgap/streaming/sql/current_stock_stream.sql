SELECT
    similars_code, depts, storage_code, goods_groups, snapshot_ts,
    count(*) AS lot_rows,
    sum(amount - reserve) AS available
FROM (
    SELECT * FROM stock_snapshots
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (
        PARTITION BY similars_code, depts, storage_code, goods_groups
    )
)
GROUP BY ALL
