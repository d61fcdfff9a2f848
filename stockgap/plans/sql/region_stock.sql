-- uses: place_days, private_items
SELECT
    ddate, region, similars_code, i_code,
    sum(closing) AS amount_apt, sum(closing) AS amount_opt, sum(closing) AS amount_total
FROM (
    -- A place with rows in both halves of the day counts once for each item of the code.
    SELECT p.*
    FROM place_days p
    LEFT JOIN private_items i
        ON p.similars_code = i.similars_code AND p.morning_rows > 0 AND p.evening_rows > 0
)
JOIN private_items USING (similars_code)
GROUP BY ALL
