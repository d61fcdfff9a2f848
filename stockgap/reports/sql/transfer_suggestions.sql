-- uses: positions
SELECT
    ddate,
    similars_code,
    giver.region AS from_region,
    taker.region AS to_region,
    least(taker.buffer - taker.amount, giver.amount - giver.buffer) AS quantity,
    3 * (taker.amount + quantity) >= taker.buffer AS resolves
FROM positions taker
JOIN positions giver USING (ddate, similars_code)
WHERE taker.no_product = 1 AND giver.region <> taker.region AND giver.amount > giver.buffer
