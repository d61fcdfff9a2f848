-- uses: stock_daily_outflow
SELECT
    region,
    similars_code,
    max(ddate) AS last_seen,
    max(ddate) FILTER (outflow > 0) AS last_outflow,
    (last_seen - coalesce(last_outflow, min(ddate)))::INT AS idle_days,
    arg_max(f.evening_stock, ddate) AS evening_stock
FROM stock_daily_outflow f
GROUP BY region, similars_code
HAVING idle_days >= 21 AND arg_max(f.evening_stock, ddate) > 0
