-- uses: sheet_rows
SELECT *, file_id IN (SELECT file_id FROM sheet_rows) AS has_rows
FROM price_files
WHERE ends_with(file_name, '.xlsx')
    AND NOT starts_with(file_name, '.')
    AND file_id NOT IN (SELECT file_id FROM price_ledger)
