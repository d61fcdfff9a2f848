-- uses: waiting_files, clean_sheet_rows
WITH winners AS (
    SELECT file_id, modified_at, modified_at::DATE AS ddate
    FROM waiting_files
    WHERE has_rows
    QUALIFY row_number() OVER (PARTITION BY ddate ORDER BY modified_at DESC, file_id DESC) = 1
)
SELECT * FROM price_history WHERE ddate NOT IN (SELECT ddate FROM winners)
UNION ALL
SELECT modified_at, ddate, i_code, price_buy_snds, price_buy_nonds
FROM winners
JOIN clean_sheet_rows USING (file_id)
