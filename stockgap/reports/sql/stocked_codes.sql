-- uses: lots
-- The exact numbers that approx_stocked_codes estimates.
SELECT
    date_trunc('week', ddate)::DATE AS week_start,
    depts,
    count(DISTINCT similars_code) AS stocked_codes
FROM lots
WHERE counted AND amount > reserve
GROUP BY CUBE (week_start, depts)
HAVING count(*) > 0
