SELECT * FROM buffer_targets WHERE loaded_at <= ddate + 3 + TIME '06:12:00'
