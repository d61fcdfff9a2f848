SELECT i_code, ddate, price_buy_snds, price_buy_nonds
FROM price_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY i_code, ddate ORDER BY load_date DESC, price_buy_snds DESC, price_buy_nonds DESC
)
