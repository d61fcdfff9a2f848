-- uses: shortage_mart
SELECT
    date_trunc('month', ddate)::DATE AS month_start,
    CASE grouping(main_concern_name, concern_name)
        WHEN 0 THEN 'concern' WHEN 1 THEN 'main_concern' ELSE 'total'
    END AS rollup_level,
    main_concern_name,
    concern_name,
    sum(buffer::DECIMAL(38, 2) * price_buy_nonds) AS target_net,
    sum(no_product * (buffer - amount) * price_buy_nonds) AS gap_net,
    sum(no_product * (buffer - amount) * price_buy_snds) AS gap_gross,
    count(*) FILTER (no_product = 1 AND price_buy_nonds = 0) AS unpriced_short_rows
FROM shortage_mart
GROUP BY month_start, ROLLUP (main_concern_name, concern_name)
