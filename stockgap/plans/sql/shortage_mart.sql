-- uses: demand_rows, region_stock, daily_prices
SELECT
    d.ddate,
    d.management,
    d.similars_code,
    m.concerns,
    m.concern_name,
    m.main_concern_name,
    m.i_code,
    d.replenishment,
    (3 * coalesce(s.amount_total, 0) < d.buffer)::INT AS no_product,
    d.sign_db,
    coalesce(l.sign_defecture, 0) AS sign_defecture,
    coalesce(s.amount_total, 0) AS amount,
    d.buffer,
    coalesce(p.price_buy_nonds, 0) AS price_buy_nonds,
    coalesce(p.price_buy_snds, 0) AS price_buy_snds
FROM demand_rows d
ASOF LEFT JOIN daily_prices p ON d.i_code = p.i_code AND d.ddate >= p.ddate
JOIN product_master m ON m.similars_code = d.similars_code
LEFT JOIN region_stock s
    ON s.similars_code = d.similars_code AND s.ddate = d.ddate AND s.region = d.region
LEFT JOIN purchase_lists l ON l.similars_code = d.similars_code AND l.create_date::DATE = d.ddate
