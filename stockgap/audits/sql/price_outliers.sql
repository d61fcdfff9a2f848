SELECT
    load_date,
    ddate,
    i_code,
    price_buy_nonds,
    median_net,
    CASE
        WHEN price_buy_nonds <= 0 THEN 'not_positive'
        WHEN price_buy_nonds > 3 * median_net THEN 'too_high'
        WHEN 3 * price_buy_nonds < median_net THEN 'too_low'
    END AS reason
FROM price_history
LEFT JOIN (
    SELECT i_code, median(price_buy_nonds::DECIMAL(24, 3)) AS median_net
    FROM price_history WHERE price_buy_nonds > 0 GROUP BY ALL HAVING count(*) >= 5
) USING (i_code)
WHERE reason IS NOT NULL
