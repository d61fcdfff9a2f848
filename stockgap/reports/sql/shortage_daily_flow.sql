-- uses: positions
SELECT
    ddate,
    region,
    count(*) FILTER (today = 1 AND yesterday IS DISTINCT FROM 1) AS new_short,
    count(*) FILTER (today = 1 AND yesterday = 1) AS still_short,
    count(*) FILTER (today = 0 AND yesterday = 1) AS recovered,
    count(*) FILTER (today IS NULL AND yesterday = 1) AS dropped
FROM (SELECT ddate, region, similars_code, no_product AS today FROM positions)
FULL JOIN (SELECT ddate + 1 AS ddate, region, similars_code, no_product AS yesterday FROM positions)
    USING (ddate, region, similars_code)
GROUP BY ALL
HAVING count(today) > 0
