-- uses: regional_targets, private_items, stock_day_close
SELECT
    ddate, region, similars_code, buffer,
    coalesce(stock, 0) AS amount,
    (3 * coalesce(stock, 0) < buffer)::INT AS no_product
FROM (SELECT ddate, region, similars_code, max(buffer) AS buffer FROM regional_targets GROUP BY ALL)
LEFT JOIN (
    SELECT ddate, region, similars_code, sum(closing) AS stock FROM stock_day_close GROUP BY ALL
) USING (ddate, region, similars_code)
WHERE similars_code IN (SELECT similars_code FROM private_items)
