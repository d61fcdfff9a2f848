-- uses: demand_rows, place_days, private_items, daily_prices
-- A place with both halves pairs each evening item with each morning item. An empty evening item is
-- taken for a missed join, and the morning item stands in for it.
WITH evening_stock AS (
    SELECT
        ddate,
        region,
        p.similars_code,
        coalesce(nullif(late.i_code, ''), early.i_code, '') AS i_code,
        sum(coalesce(evening, 0)) AS total
    FROM place_days p
    JOIN private_items late ON p.similars_code = late.similars_code
    LEFT JOIN private_items early
        ON p.similars_code = early.similars_code AND p.morning_rows > 0 AND p.evening_rows > 0
    GROUP BY 1, 2, 3, 4
),
stocked AS (
    SELECT d.*, if(management IN ('ЦС_АБ', 'РС_АБ'), coalesce(total, 0), 0) AS amount
    FROM demand_rows d
    LEFT JOIN evening_stock USING (ddate, region, similars_code)
)
SELECT
    d.ddate,
    d.management,
    d.similars_code,
    m.concerns,
    m.concern_name,
    m.main_concern_name,
    m.i_code,
    d.replenishment,
    (3 * d.amount < d.buffer)::INT AS no_product,
    d.sign_db,
    coalesce(l.sign_defecture, 0) AS sign_defecture,
    d.amount,
    d.buffer,
    coalesce(p.price_buy_nonds, 0) AS price_buy_nonds,
    coalesce(p.price_buy_snds, 0) AS price_buy_snds
FROM stocked d
ASOF LEFT JOIN daily_prices p ON d.i_code = p.i_code AND d.ddate >= p.ddate
JOIN product_master m ON m.similars_code = d.similars_code
LEFT JOIN purchase_lists l ON l.similars_code = d.similars_code AND l.create_date::DATE = d.ddate
