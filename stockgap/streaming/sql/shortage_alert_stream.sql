-- uses: positions, stock_day_close
SELECT p.ddate, p.region, p.similars_code, p.amount, p.buffer, b.amount AS previous_amount
FROM (FROM positions SEMI JOIN stock_day_close USING (ddate, region, similars_code)) p
JOIN positions b
    ON b.region = p.region AND b.similars_code = p.similars_code AND b.ddate = p.ddate - 1
WHERE p.no_product = 1 AND b.no_product = 0
