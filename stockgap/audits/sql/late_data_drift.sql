-- uses: positions, regional_targets, stock_close_stream
WITH published AS (
    SELECT ddate, region, similars_code, buffer, coalesce(amount, 0) AS amount
    FROM (
        SELECT ddate, region, similars_code, max(buffer) AS buffer
        FROM regional_targets WHERE loaded_at <= ddate + 3 + TIME '06:12:00' GROUP BY ALL
    )
    LEFT JOIN stock_close_stream USING (ddate, region, similars_code)
)
SELECT
    ddate,
    region,
    similars_code,
    o.buffer AS old_buffer,
    n.buffer AS new_buffer,
    o.amount AS old_amount,
    n.amount AS new_amount,
    (3 * o.amount < o.buffer)::INT AS old_no_product,
    n.no_product AS new_no_product
FROM positions n
LEFT JOIN published o USING (ddate, region, similars_code)
WHERE o.buffer IS NULL OR o.buffer <> n.buffer OR o.amount <> n.amount
