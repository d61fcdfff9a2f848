WITH arrivals AS (
    SELECT 'stock_snapshots' AS table_name, snapshot_ts::DATE AS ddate, loaded_at
    FROM stock_snapshots
    UNION ALL
    SELECT 'buffer_targets', ddate, loaded_at FROM buffer_targets
    UNION ALL
    SELECT 'purchase_lists', create_date::DATE, loaded_at FROM purchase_lists
),
needs AS (
    SELECT *, greatest(1, loaded_at::DATE - ddate + (loaded_at::TIME > TIME '06:12:00')::INT) AS k
    FROM arrivals
)
SELECT
    table_name,
    ddate,
    count(*) AS row_count,
    count(*) FILTER (k > 1) AS late_rows,
    count(*) FILTER (k > 3) AS missed_rows,
    max(k)::INT AS max_lookback,
    list(k ORDER BY k)[(99 * count(*) + 99) // 100]::INT AS lookback_99
FROM needs
GROUP BY table_name, ddate
