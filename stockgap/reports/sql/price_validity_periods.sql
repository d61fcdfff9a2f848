-- uses: daily_prices
SELECT
    i_code,
    ddate AS valid_from,
    lead(ddate) OVER (PARTITION BY i_code ORDER BY ddate) AS valid_to,
    price_buy_snds,
    price_buy_nonds,
    price_buy_nonds - lag(price_buy_nonds) OVER (PARTITION BY i_code ORDER BY ddate) AS net_change
FROM (
    SELECT * FROM daily_prices
    WINDOW in_order AS (PARTITION BY i_code ORDER BY ddate)
    QUALIFY lag(price_buy_snds) OVER in_order IS DISTINCT FROM price_buy_snds
        OR lag(price_buy_nonds) OVER in_order IS DISTINCT FROM price_buy_nonds
)
