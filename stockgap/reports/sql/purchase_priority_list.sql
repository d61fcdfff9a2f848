-- uses: shortage_positions
SELECT
    ddate,
    region,
    similars_code,
    row_number() OVER urgency AS place,
    fill_percent,
    quantity,
    net_cost,
    sum(coalesce(net_cost, 0)) OVER urgency AS running_cost
FROM (
    SELECT
        *,
        (amount * 10000)::HUGEINT AS above,
        (buffer * 100)::HUGEINT AS below,
        (above // below - (above % below < 0)::INT)::BIGINT AS fill_percent,
        ceil(buffer - amount)::BIGINT AS quantity,
        CASE WHEN net_price > 0 THEN quantity * net_price END AS net_cost
    FROM shortage_positions
    WHERE no_product = 1
)
WINDOW urgency AS (
    PARTITION BY ddate, region ORDER BY fill_percent, net_cost DESC NULLS LAST, similars_code
)
