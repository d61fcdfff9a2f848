SELECT ddate, 'ЦС' AS region, similars_code, buf_sign, buffer_cfo AS buffer, loaded_at
FROM buffer_targets
WHERE buffer_cfo > 0
UNION ALL
SELECT ddate, 'РС', similars_code, buf_sign, buffer_ufo, loaded_at
FROM buffer_targets
WHERE buffer_ufo > 0
