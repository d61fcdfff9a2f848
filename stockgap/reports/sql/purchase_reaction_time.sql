-- uses: shortage_episodes
SELECT
    region,
    e.similars_code,
    first_day,
    last_day,
    min(create_date) AS first_listed,
    (min(create_date)::DATE - first_day)::INT AS wait_days,
    count(*) FILTER (create_date::DATE <= last_day) AS lines_during
FROM shortage_episodes e
LEFT JOIN purchase_lists l ON l.similars_code = e.similars_code AND create_date >= first_day
GROUP BY region, e.similars_code, first_day, last_day
