-- uses: stock_day_close, private_items, daily_prices
SELECT
    ddate,
    depts,
    sum(closing) AS quantity,
    coalesce(sum(closing * price), 0) AS net_value,
    coalesce(sum(closing) FILTER (price IS NULL), 0) AS unpriced_quantity
FROM (
    SELECT s.*, max(p.price_buy_nonds) AS price
    FROM stock_day_close s
    JOIN private_items i ON i.similars_code = s.similars_code
    ASOF LEFT JOIN daily_prices p ON i.i_code = p.i_code AND s.ddate >= p.ddate
    WHERE closing IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
