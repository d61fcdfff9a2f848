-- uses: positions, regional_targets, private_items, region_stock
SELECT
    *,
    target_rows * item_count * greatest(stock_rows, 1) * master_rows * greatest(list_rows, 1)
        AS mart_rows
FROM (
    SELECT
        ddate,
        region,
        similars_code,
        (
            SELECT count(*) FROM regional_targets t
            WHERE t.ddate = p.ddate AND t.region = p.region AND t.similars_code = p.similars_code
        ) AS target_rows,
        (SELECT count(*) FROM private_items WHERE similars_code = p.similars_code) AS item_count,
        (
            SELECT count(*) FROM region_stock s
            WHERE s.ddate = p.ddate AND s.region = p.region AND s.similars_code = p.similars_code
        ) AS stock_rows,
        (SELECT count(*) FROM product_master WHERE similars_code = p.similars_code) AS master_rows,
        (
            SELECT count(*) FROM purchase_lists l
            WHERE l.create_date::DATE = p.ddate AND l.similars_code = p.similars_code
        ) AS list_rows
    FROM positions p
)
WHERE mart_rows <> target_rows
