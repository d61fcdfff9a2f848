-- uses: runs, clean_sheet_rows
SELECT * FROM price_history WHERE ddate NOT IN (SELECT run_date FROM runs WHERE outcome = 'loaded')
UNION ALL
SELECT run_time, run_date, i_code, price_buy_snds, price_buy_nonds
FROM runs
JOIN clean_sheet_rows USING (file_id)
