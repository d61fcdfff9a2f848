SELECT * FROM stock_snapshots WHERE loaded_at <= snapshot_ts::DATE + 3 + TIME '06:12:00'
