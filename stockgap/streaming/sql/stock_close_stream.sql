-- uses: lots
SELECT
    ddate, region, similars_code, coalesce(sum(closing), 0) AS amount, sum(n)::BIGINT AS row_count
FROM (
    SELECT
        ddate, region, similars_code, depts, storage_code, goods_groups,
        coalesce(sum(available) FILTER (late), sum(available)) AS closing, count(*) AS n
    FROM lots
    WHERE counted AND loaded_at <= ddate + 3 + TIME '06:12:00'
    GROUP BY ALL
)
GROUP BY ALL
