-- uses: positions, lots
WITH places AS (
    SELECT
        ddate, region, similars_code, depts, storage_code, goods_groups, counted,
        coalesce(sum(amount) FILTER (late), sum(amount)) AS unreserved,
        coalesce(sum(available) FILTER (late), sum(available)) AS closing
    FROM lots
    GROUP BY ALL
)
SELECT
    ddate,
    region,
    similars_code,
    coalesce(sum(unreserved) FILTER (counted), 0) AS on_hand,
    coalesce(sum(closing), 0) AS all_places,
    CASE
        WHEN count(depts) = 0 THEN 'no_snapshot'
        WHEN 3 * on_hand >= buffer THEN 'reserved'
        WHEN 3 * all_places >= buffer THEN 'blocked'
        ELSE 'low_stock'
    END AS cause
FROM positions
LEFT JOIN places USING (ddate, region, similars_code)
WHERE no_product = 1
GROUP BY ddate, region, similars_code, buffer
