SELECT * FROM purchase_lists WHERE loaded_at <= create_date::DATE + 3 + TIME '06:12:00'
