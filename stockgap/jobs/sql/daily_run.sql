-- uses: runs, price_load as price_history, shortage_mart
SELECT *
FROM shortage_mart
WHERE EXISTS (FROM runs WHERE outcome <> 'failed' AND ddate BETWEEN run_date - 3 AND run_date - 1)
