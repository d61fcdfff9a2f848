-- uses: stock_day_close
SELECT
    ddate,
    region,
    similars_code,
    sum(greatest(morning - evening, 0)) AS outflow,
    sum(greatest(evening - morning, 0)) AS inflow,
    sum(evening) AS evening_stock,
    count(*) FILTER (morning > 0 AND evening <= 0) AS sold_out_places
FROM stock_day_close
WHERE morning IS NOT NULL AND evening IS NOT NULL
GROUP BY ALL
