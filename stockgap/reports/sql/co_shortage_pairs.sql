-- uses: positions
WITH short AS (
    SELECT *, count(*) OVER (PARTITION BY similars_code) AS short_days
    FROM (SELECT DISTINCT similars_code, ddate FROM positions WHERE no_product = 1)
    JOIN (SELECT similars_code, min(concerns) AS concerns FROM product_master GROUP BY ALL)
        USING (similars_code)
)
SELECT
    a.concerns,
    a.similars_code AS code_a,
    b.similars_code AS code_b,
    count(*) AS both_days,
    min(a.short_days + b.short_days) - count(*) AS either_days
FROM short a
JOIN short b ON a.concerns = b.concerns AND a.ddate = b.ddate AND a.similars_code < b.similars_code
GROUP BY ALL
HAVING both_days >= 5 AND 2 * both_days >= either_days
