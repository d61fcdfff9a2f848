-- uses: daily_prices
WITH weeks AS (SELECT DATE '2024-01-07' + 7 * n::INT AS week_end FROM range(9) t(n)),
items AS (SELECT DISTINCT concerns, i_code FROM product_master WHERE i_code <> '-'),
ratios AS (
    SELECT concerns, week_end, later.price_buy_nonds::DOUBLE / earlier.price_buy_nonds AS ratio
    FROM (FROM items, weeks) i
    ASOF JOIN daily_prices later ON i.i_code = later.i_code AND week_end >= later.ddate
    ASOF JOIN daily_prices earlier ON i.i_code = earlier.i_code AND week_end - 7 >= earlier.ddate
    WHERE later.price_buy_nonds > 0 AND earlier.price_buy_nonds > 0
)
SELECT *, 100 * product(week_ratio) OVER (PARTITION BY concerns ORDER BY week_end) AS price_index
FROM (
    SELECT concerns, week_end, count(ratio) AS item_count, coalesce(geomean(ratio), 1) AS week_ratio
    FROM (FROM (SELECT DISTINCT concerns FROM product_master WHERE concerns IS NOT NULL), weeks)
    LEFT JOIN ratios USING (concerns, week_end)
    GROUP BY concerns, week_end
)
