-- uses: positions
SELECT
    p.ddate,
    p.region,
    p.similars_code,
    coalesce(sum(quantity), 0) AS on_order,
    (p.ddate - min(order_date))::INT AS waiting_days,
    CASE
        WHEN count(quantity) = 0 THEN 'not_ordered'
        WHEN 3 * (p.amount + sum(quantity)) < p.buffer THEN 'too_little'
        ELSE 'covered'
    END AS order_state
FROM positions p
LEFT JOIN (SELECT DISTINCT * FROM deliveries WHERE quantity > 0) d
    ON d.similars_code = p.similars_code AND d.region = p.region
    AND d.order_date <= p.ddate AND p.ddate < coalesce(d.ddate, 'infinity'::DATE)
WHERE p.no_product = 1
GROUP BY p.ddate, p.region, p.similars_code, p.amount, p.buffer
