-- uses: timely_snapshots as stock_snapshots, timely_targets as buffer_targets
-- uses: timely_lines as purchase_lists, shortage_mart
SELECT * FROM shortage_mart
