-- uses: private_items
SELECT *, count(*) OVER (PARTITION BY similars_code) AS item_count FROM private_items
