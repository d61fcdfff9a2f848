SELECT
    depts,
    similars_code,
    count(*) AS code_rows,
    (sum(count(*)) OVER (PARTITION BY depts))::BIGINT AS dept_rows
FROM stock_snapshots
GROUP BY depts, similars_code
QUALIFY 100 * code_rows >= dept_rows
