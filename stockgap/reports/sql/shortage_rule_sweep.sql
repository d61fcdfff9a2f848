-- uses: positions, lots
WITH hours AS (SELECT unnest([12, 16, 20]) AS cut_hour),
divisors AS (SELECT unnest([2, 3, 4, 5]) AS divisor),
places AS (
    SELECT
        cut_hour, ddate, region, similars_code, depts, storage_code, goods_groups,
        coalesce(sum(available) FILTER (hour(snapshot_ts) >= cut_hour), sum(available)) AS closing
    FROM lots, hours
    WHERE counted
    GROUP BY ALL
),
flags AS (
    SELECT cut_hour, divisor, region, no_product, divisor * coalesce(stock, 0) < buffer AS short
    FROM (FROM positions, hours, divisors)
    LEFT JOIN (
        SELECT cut_hour, ddate, region, similars_code, sum(closing) AS stock
        FROM places GROUP BY ALL
    ) USING (cut_hour, ddate, region, similars_code)
)
SELECT
    cut_hour,
    divisor,
    region,
    count(*) AS position_count,
    count(*) FILTER (short) AS short_count,
    count(*) FILTER (short::INT <> no_product) AS changed_count
FROM flags
GROUP BY ALL
