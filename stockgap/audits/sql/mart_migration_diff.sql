-- uses: shortage_mart, shortage_mart_literal
SELECT
    ddate,
    management,
    count(*) FILTER (NOT legacy) AS mart_rows,
    count(*) FILTER (NOT legacy AND no_product = 1) AS short_rows,
    sum(m.amount) FILTER (NOT legacy) AS amount,
    count(*) FILTER (legacy AND no_product = 1) AS legacy_short_rows,
    sum(m.amount) FILTER (legacy) AS legacy_amount
FROM (
    SELECT *, false AS legacy FROM shortage_mart UNION ALL SELECT *, true FROM shortage_mart_literal
) m
GROUP BY ddate, management
