-- uses: shortage_episodes
SELECT
    *,
    product(1 - recoveries / at_risk) OVER (PARTITION BY region ORDER BY short_days) AS still_short
FROM (
    SELECT
        l.region,
        l.short_days,
        count(*) AS at_risk,
        count(*) FILTER (e.short_days = l.short_days AND recovered) AS recoveries,
        count(*) FILTER (e.short_days = l.short_days AND NOT recovered) AS censored
    FROM (SELECT DISTINCT region, short_days FROM shortage_episodes) l
    JOIN shortage_episodes e ON e.region = l.region AND e.short_days >= l.short_days
    GROUP BY ALL
)
