-- uses: private_items
SELECT similars_code, 'not_in_dictionary' AS issue
FROM (SELECT similars_code FROM buffer_targets UNION SELECT similars_code FROM stock_snapshots)
ANTI JOIN product_dictionary USING (similars_code)
UNION
SELECT similars_code, 'several_items' FROM private_items GROUP BY ALL HAVING count(*) > 1
UNION
SELECT a.similars_code, 'shared_item'
FROM private_items a
JOIN private_items b ON a.i_code = b.i_code AND a.similars_code <> b.similars_code
UNION
SELECT similars_code, 'mixed_label'
FROM private_items JOIN product_dictionary USING (similars_code)
WHERE stm IS DISTINCT FROM 'СТМ'
UNION
SELECT similars_code, 'not_in_master'
FROM private_items ANTI JOIN product_master USING (similars_code)
UNION
SELECT similars_code, 'several_master_rows'
FROM product_master SEMI JOIN private_items USING (similars_code)
GROUP BY ALL HAVING count(*) > 1
UNION
SELECT similars_code, 'master_item_differs'
FROM product_master ANTI JOIN private_items USING (similars_code, i_code)
WHERE similars_code IN (SELECT similars_code FROM private_items)
UNION
SELECT similars_code, 'never_priced'
FROM private_items LEFT JOIN price_history USING (i_code)
GROUP BY ALL HAVING count(ddate) = 0
