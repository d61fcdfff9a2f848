SELECT *, item_code IS NOT NULL AND price_no_vat IS NOT NULL AS usable
FROM price_feed
WHERE sheet_name = 'products_stm_only'
