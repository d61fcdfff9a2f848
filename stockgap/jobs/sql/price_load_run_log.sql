-- uses: backlog_period as run_period, runs, clean_sheet_rows
SELECT
    run_date,
    outcome,
    r.file_id,
    (SELECT count(*) FROM clean_sheet_rows c WHERE c.file_id = r.file_id) AS rows_loaded,
    CASE WHEN outcome = 'loaded'
        THEN left(file_name, -5) || strftime(run_time, '_%Y-%m-%d_%H-%M-%S.xlsx')
    END AS archive_name
FROM runs r
LEFT JOIN price_files f ON f.file_id = r.file_id
