-- uses: runs, clean_sheet_rows
SELECT run_time AS load_date, run_date AS ddate, i_code, price_buy_snds, price_buy_nonds
FROM runs
JOIN clean_sheet_rows USING (file_id)
