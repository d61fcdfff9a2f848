-- uses: stock_daily_outflow, positions, private_items
WITH unplanned AS (
    SELECT
        region, similars_code,
        count(*) AS unplanned_days, max(ddate) AS last_unplanned, sum(outflow) AS unplanned_outflow
    FROM stock_daily_outflow
    ANTI JOIN positions USING (ddate, region, similars_code)
    WHERE outflow > 0 AND similars_code IN (SELECT similars_code FROM private_items)
    GROUP BY ALL
)
SELECT
    region,
    similars_code,
    unplanned_days,
    last_unplanned,
    last_planned,
    unplanned_outflow,
    unplanned_outflow / whole AS unplanned_share
FROM unplanned
JOIN (SELECT region, similars_code, sum(outflow) AS whole FROM stock_daily_outflow GROUP BY ALL)
    USING (region, similars_code)
LEFT JOIN (SELECT region, similars_code, max(ddate) AS last_planned FROM positions GROUP BY ALL)
    USING (region, similars_code)
