-- uses: shortage_positions, stock_daily_outflow
WITH moved AS (
    SELECT * FROM shortage_positions
    JOIN stock_daily_outflow USING (ddate, region, similars_code)
    WHERE net_price > 0
),
steadiness AS (
    SELECT similars_code, stddev_pop(outflow) / avg(outflow) AS variation
    FROM (SELECT similars_code, ddate, sum(outflow) AS outflow FROM moved GROUP BY ALL)
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        sum(turnover) OVER (ORDER BY turnover DESC, similars_code) - turnover AS ahead,
        sum(turnover) OVER () AS whole
    FROM (
        SELECT similars_code, sum(outflow * net_price) AS turnover, avg(no_product) AS short_share
        FROM moved GROUP BY ALL HAVING turnover > 0
    )
)
SELECT
    similars_code,
    turnover,
    CASE WHEN 100 * ahead < 80 * whole THEN 'A' WHEN 100 * ahead < 95 * whole THEN 'B' ELSE 'C' END
        AS abc_class,
    variation,
    CASE WHEN round(variation, 6) < 0.5 THEN 'X' WHEN round(variation, 6) < 1 THEN 'Y' ELSE 'Z' END
        AS xyz_class,
    short_share
FROM ranked
JOIN steadiness USING (similars_code)
