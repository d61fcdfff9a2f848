-- uses: sequence_period as run_period, runs, price_load, shortage_positions, private_items
-- A run's prices hold from its own day on, so later runs do not reach the days of its digest.
WITH loaded_prices AS (
    FROM price_load
    QUALIFY 1 = row_number() OVER (
        PARTITION BY i_code, ddate
        ORDER BY load_date DESC, price_buy_snds DESC, price_buy_nonds DESC
    )
),
repriced AS (
    SELECT s.*, max(p.price_buy_nonds) AS loaded_price
    FROM shortage_positions s
    JOIN private_items i ON i.similars_code = s.similars_code
    ASOF LEFT JOIN loaded_prices p ON i.i_code = p.i_code AND s.ddate >= p.ddate
    GROUP BY ALL
)
SELECT
    run_date,
    ddate,
    region,
    count(*) AS position_count,
    count(*) FILTER (no_product = 1) AS short_count,
    coalesce(sum((buffer - amount) * loaded_price) FILTER (no_product = 1 AND loaded_price > 0), 0)
        AS gap_value,
    count(*) FILTER (no_product = 1 AND coalesce(loaded_price, 0) <= 0) AS unpriced_short,
    count(*) FILTER (loaded_price IS DISTINCT FROM net_price) AS repriced_count
FROM repriced
JOIN runs ON outcome <> 'failed' AND ddate BETWEEN run_date - 3 AND run_date - 1
GROUP BY ALL
