SELECT
    concerns,
    count(days) AS received_lines,
    count(*) - count(days) AS open_lines,
    avg(days) AS mean_days,
    quantile_disc(days, 0.5)::INT AS median_days,
    quantile_disc(days, 0.9)::INT AS days_90
FROM (SELECT DISTINCT *, ddate - order_date AS days FROM deliveries)
LEFT JOIN (SELECT similars_code, min(concerns) AS concerns FROM product_master GROUP BY ALL)
    USING (similars_code)
WHERE quantity > 0 AND order_date IS NOT NULL AND coalesce(days, 0) >= 0
GROUP BY ALL
