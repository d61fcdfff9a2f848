-- uses: lots
WITH calendar AS (
    SELECT depts, unnest(generate_series(min(ddate), max(ddate), INTERVAL 1 DAY))::DATE AS ddate
    FROM lots
    GROUP BY depts
)
SELECT
    depts,
    ddate,
    if(late, 'evening', 'morning') AS day_half,
    count(DISTINCT snapshot_ts) AS snapshot_count,
    count(snapshot_ts) AS row_count
FROM (SELECT *, unnest([false, true]) AS late FROM calendar)
LEFT JOIN lots USING (depts, ddate, late)
GROUP BY ALL
HAVING snapshot_count <> 1
