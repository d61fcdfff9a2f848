-- uses: sheet_rows
SELECT
    file_id,
    row_no,
    CASE
        WHEN price_no_vat IS NULL THEN 'no_net_price'
        WHEN item_code IS NULL THEN 'no_code'
        WHEN price_with_vat IS NULL THEN 'gross_filled'
        ELSE 'ok'
    END AS verdict,
    item_code AS i_code,
    if(verdict = 'gross_filled', 0, price_with_vat) AS price_buy_snds,
    price_no_vat AS price_buy_nonds
FROM sheet_rows
