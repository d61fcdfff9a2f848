-- uses: positions
WITH short AS (SELECT * FROM positions WHERE no_product = 1),
starts AS (
    SELECT s.* FROM short s
    ANTI JOIN short b
        ON b.region = s.region AND b.similars_code = s.similars_code AND b.ddate = s.ddate - 1
),
spells AS (
    SELECT
        s.region, s.similars_code, b.ddate AS first_day, max(s.ddate) AS last_day,
        count(*)::INT AS short_days, max(s.buffer - s.amount) AS max_gap
    FROM short s
    ASOF JOIN starts b
        ON b.region = s.region AND b.similars_code = s.similars_code AND s.ddate >= b.ddate
    GROUP BY ALL
)
SELECT e.*, p.ddate IS NOT NULL AS recovered
FROM spells e
LEFT JOIN positions p
    ON p.region = e.region AND p.similars_code = e.similars_code AND p.ddate = e.last_day + 1
