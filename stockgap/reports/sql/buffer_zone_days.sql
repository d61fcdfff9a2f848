-- uses: positions
SELECT
    date_trunc('week', ddate)::DATE AS week_start,
    region,
    similars_code,
    count(*) FILTER (amount <= 0) AS empty_days,
    count(*) FILTER (amount > 0 AND 3 * amount < buffer) AS red_days,
    count(*) FILTER (3 * amount >= buffer AND 3 * amount < 2 * buffer) AS yellow_days,
    count(*) FILTER (3 * amount >= 2 * buffer AND amount <= buffer) AS green_days,
    count(*) FILTER (amount > buffer) AS over_days
FROM positions
GROUP BY ALL
