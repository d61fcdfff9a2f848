-- uses: runs, clean_sheet_rows, daily_prices
SELECT
    i_code,
    old_net,
    new_net,
    CASE
        WHEN old_net IS NULL THEN 'new'
        WHEN new_net IS NULL THEN 'unlisted'
        WHEN new_net > old_net THEN 'up'
        WHEN new_net < old_net THEN 'down'
        ELSE 'same'
    END AS change_kind
FROM (
    SELECT i_code, arg_max(price_buy_nonds, ddate) AS old_net
    FROM daily_prices WHERE ddate < (SELECT run_date FROM runs) GROUP BY ALL
)
FULL JOIN (
    SELECT i_code, last(price_buy_nonds ORDER BY price_buy_snds, price_buy_nonds) AS new_net
    FROM runs JOIN clean_sheet_rows USING (file_id) GROUP BY ALL
) USING (i_code)
