-- uses: positions, item_code_families, private_items, stock_day_close
SELECT planned.*, coalesce(stock, 0) AS amount, (3 * amount < buffer)::INT AS no_product
FROM (
    SELECT
        ddate,
        region,
        family_code,
        count(*) AS planned_codes,
        count(*) FILTER (no_product = 1) AS short_codes,
        sum(buffer) AS buffer
    FROM positions
    JOIN item_code_families USING (similars_code)
    WHERE family_size > 1
    GROUP BY ALL
) planned
LEFT JOIN (
    SELECT ddate, region, family_code, sum(closing) AS stock
    FROM stock_day_close
    JOIN item_code_families USING (similars_code)
    WHERE similars_code IN (SELECT similars_code FROM private_items)
    GROUP BY ALL
) USING (ddate, region, family_code)
WHERE short_codes > 0
