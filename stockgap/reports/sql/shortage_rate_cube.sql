-- uses: shortage_mart
SELECT
    ddate,
    management,
    sign_db,
    count(*) AS mart_rows,
    count(*) FILTER (no_product = 1) AS short_rows,
    count(DISTINCT similars_code) AS code_count,
    count(DISTINCT similars_code) FILTER (no_product = 1) AS short_codes,
    short_rows / mart_rows AS shortage_rate
FROM shortage_mart
GROUP BY CUBE (ddate, management, sign_db)
HAVING count(*) > 0
