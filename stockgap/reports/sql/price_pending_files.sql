-- uses: waiting_files, sheet_rows, clean_sheet_rows
WITH items AS (
    SELECT file_id, i_code, count(DISTINCT price_buy_nonds) AS prices
    FROM clean_sheet_rows GROUP BY ALL
)
SELECT
    file_id,
    file_name,
    row_number() OVER (ORDER BY modified_at DESC, file_id DESC)::INT AS queue_place,
    (SELECT count(*) FROM sheet_rows r WHERE r.file_id = f.file_id) AS sheet_rows,
    (SELECT count(*) FROM clean_sheet_rows r WHERE r.file_id = f.file_id) AS clean_rows,
    (SELECT count(*) FROM items i WHERE i.file_id = f.file_id) AS item_count,
    (SELECT count(*) FROM items i WHERE i.file_id = f.file_id AND prices > 1) AS conflicting_items
FROM waiting_files f
