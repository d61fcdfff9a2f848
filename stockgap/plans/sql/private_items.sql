SELECT DISTINCT similars_code, i_code
FROM product_dictionary
WHERE stm = 'СТМ' AND i_code <> '-' AND similars_code IS NOT NULL
