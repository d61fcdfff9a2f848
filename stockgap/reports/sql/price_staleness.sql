-- uses: demand_asof_price
SELECT
    ddate,
    management,
    count(*) AS demand_rows,
    count(*) FILTER (price_date IS NULL) AS unpriced_rows,
    count(*) FILTER (price_date < ddate - 14) AS stale_rows,
    avg(price_age_days) AS mean_age_days,
    max(price_age_days) AS max_age_days
FROM demand_asof_price
GROUP BY ALL
