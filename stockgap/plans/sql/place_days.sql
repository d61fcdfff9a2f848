-- uses: lots
SELECT *, coalesce(evening, morning) AS closing
FROM (
    SELECT
        ddate, similars_code, depts, storage_code, goods_groups, region,
        sum(available) AS morning, count(*) AS morning_rows
    FROM lots WHERE counted AND NOT late GROUP BY ALL
)
FULL JOIN (
    SELECT
        ddate, similars_code, depts, storage_code, goods_groups, region,
        sum(available) AS evening, count(*) AS evening_rows
    FROM lots WHERE counted AND late GROUP BY ALL
) USING (ddate, similars_code, depts, storage_code, goods_groups, region)
