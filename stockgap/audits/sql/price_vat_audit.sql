WITH rated AS (
    SELECT
        *,
        (price_buy_nonds * 100)::HUGEINT AS net_cents,
        (price_buy_snds * 100)::HUGEINT - net_cents AS vat_cents,
        100 * abs(vat_cents) // net_cents
            + (2 * (100 * abs(vat_cents) % net_cents) >= net_cents)::INT
            AS magnitude,
        CASE WHEN price_buy_snds > 0 THEN (sign(vat_cents) * magnitude)::BIGINT END AS vat_percent
    FROM price_history
    WHERE price_buy_nonds > 0
),
usual AS (
    SELECT i_code, first(vat_percent ORDER BY n DESC, vat_percent) AS usual_percent
    FROM (SELECT i_code, vat_percent, count(vat_percent) AS n FROM rated GROUP BY ALL)
    GROUP BY ALL
)
SELECT load_date, ddate, i_code, price_buy_snds, price_buy_nonds, vat_percent, usual_percent
FROM rated
JOIN usual USING (i_code)
WHERE vat_percent IS NULL OR vat_percent <> usual_percent
