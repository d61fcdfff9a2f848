-- uses: sheet_rows
SELECT
    file_id,
    item_code AS i_code,
    coalesce(price_with_vat, 0) AS price_buy_snds,
    price_no_vat AS price_buy_nonds
FROM sheet_rows
WHERE usable
