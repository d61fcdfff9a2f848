WITH RECURSIVE pairs AS (
    SELECT DISTINCT similars_code, i_code
    FROM product_dictionary
    WHERE similars_code IS NOT NULL AND i_code NOT IN ('', '-')
),
reach (similars_code, relative_code) AS (
    SELECT similars_code, similars_code FROM product_dictionary WHERE similars_code IS NOT NULL
    UNION
    SELECT r.similars_code, b.similars_code
    FROM reach r
    JOIN pairs a ON a.similars_code = r.relative_code
    JOIN pairs b ON b.i_code = a.i_code
)
SELECT
    r.similars_code,
    min(relative_code) AS family_code,
    count(DISTINCT relative_code) AS family_size,
    count(DISTINCT i_code) AS family_items
FROM reach r
LEFT JOIN pairs p ON p.similars_code = r.relative_code
GROUP BY ALL
