-- uses: positions
SELECT
    p.ddate,
    p.region,
    p.similars_code,
    count(*) FILTER (p.ddate - b.ddate < 7) AS days_7,
    avg(1 - b.no_product) FILTER (p.ddate - b.ddate < 7) AS availability_7,
    count(*) AS days_28,
    avg(1 - b.no_product) AS availability_28
FROM positions p
JOIN positions b
    ON b.region = p.region AND b.similars_code = p.similars_code
    AND b.ddate BETWEEN p.ddate - 27 AND p.ddate
GROUP BY ALL
