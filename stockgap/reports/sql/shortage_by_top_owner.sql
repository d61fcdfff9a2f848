-- uses: shortage_positions, concern_top_owner
SELECT
    date_trunc('month', ddate)::DATE AS month_start,
    top_owner,
    count(DISTINCT similars_code) AS code_count,
    count(*) AS position_count,
    count(*) FILTER (no_product = 1) AS short_count,
    sum(no_product * (buffer - amount) * greatest(net_price, 0)) AS gap_value,
    avg(no_product) AS shortage_rate
FROM shortage_positions
LEFT JOIN (
    SELECT similars_code, min(concern_name) AS concern_name FROM product_master GROUP BY ALL
) USING (similars_code)
LEFT JOIN concern_top_owner USING (concern_name)
GROUP BY ALL
