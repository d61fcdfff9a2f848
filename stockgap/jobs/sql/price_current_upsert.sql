-- uses: waiting_files, clean_sheet_rows
SELECT *
FROM (
    SELECT i_code, ddate, load_date, price_buy_snds, price_buy_nonds FROM price_history
    UNION ALL
    SELECT i_code, modified_at::DATE, modified_at, price_buy_snds, price_buy_nonds
    FROM waiting_files JOIN clean_sheet_rows USING (file_id)
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY i_code
    ORDER BY ddate DESC, load_date DESC, price_buy_snds DESC, price_buy_nonds DESC
)
