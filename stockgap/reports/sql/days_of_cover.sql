-- uses: positions, stock_daily_outflow
SELECT *, greatest(amount, 0) / nullif(mean_outflow, 0) AS cover_days
FROM (
    SELECT
        p.ddate, p.region, p.similars_code, p.amount,
        count(f.ddate) AS observed_days, avg(f.outflow) AS mean_outflow
    FROM positions p
    LEFT JOIN stock_daily_outflow f
        ON f.region = p.region AND f.similars_code = p.similars_code
        AND f.ddate BETWEEN p.ddate - 13 AND p.ddate
    GROUP BY ALL
)
