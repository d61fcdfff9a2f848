-- uses: shortage_positions
SELECT
    week_start,
    region,
    row_number() OVER (PARTITION BY week_start, region ORDER BY gap_value DESC, similars_code)::INT
        AS place,
    similars_code,
    short_days,
    gap_value
FROM (
    SELECT
        date_trunc('week', ddate)::DATE AS week_start, region, similars_code,
        count(*) AS short_days, sum((buffer - amount) * net_price) AS gap_value
    FROM shortage_positions
    WHERE no_product = 1 AND net_price > 0
    GROUP BY ALL
)
QUALIFY place <= 20
