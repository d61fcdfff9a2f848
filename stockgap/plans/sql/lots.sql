SELECT
    *,
    snapshot_ts::DATE AS ddate,
    hour(snapshot_ts) >= 16 AS late,
    amount - reserve AS available,
    if(depts IN (26, 126) OR depts = 15 AND storage_code IN (36, 39), 'РС', 'ЦС') AS region,
    storage_code IN (31, 34, 36, 39) AND goods_groups IN (7, 25, 26, 31) AS counted
FROM stock_snapshots
