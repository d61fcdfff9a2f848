-- uses: positions, private_items, daily_prices
SELECT s.*, max(p.price_buy_nonds) AS net_price
FROM positions s
JOIN private_items i ON i.similars_code = s.similars_code
ASOF LEFT JOIN daily_prices p ON i.i_code = p.i_code AND s.ddate >= p.ddate
GROUP BY ALL
