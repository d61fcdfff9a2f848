-- uses: demand_rows, daily_prices
SELECT
    d.ddate,
    d.management,
    d.similars_code,
    d.i_code,
    d.buffer,
    coalesce(p.price_buy_nonds, 0) AS price_buy_nonds,
    coalesce(p.price_buy_snds, 0) AS price_buy_snds,
    p.ddate AS price_date,
    (d.ddate - p.ddate)::INT AS price_age_days
FROM demand_rows d
ASOF LEFT JOIN daily_prices p ON d.i_code = p.i_code AND d.ddate >= p.ddate
