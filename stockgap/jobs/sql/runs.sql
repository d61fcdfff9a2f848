-- uses: run_period, waiting_files
-- One run a day, each taking the newest file that no run before it has loaded.
WITH RECURSIVE steps (run_time, file_id, has_rows, loaded) AS (
    SELECT first_run - INTERVAL 1 DAY, NULL::BIGINT, NULL::BOOLEAN, []::BIGINT[] FROM run_period
    UNION ALL
    SELECT
        s.run_time + INTERVAL 1 DAY,
        f.file_id,
        f.has_rows,
        if(f.has_rows, list_append(s.loaded, f.file_id), s.loaded)
    FROM steps s
    LEFT JOIN waiting_files f
        ON f.modified_at <= s.run_time + INTERVAL 1 DAY AND NOT list_contains(s.loaded, f.file_id)
    WHERE s.run_time < (SELECT last_run FROM run_period)
    QUALIFY row_number() OVER (ORDER BY f.modified_at DESC, f.file_id DESC) = 1
)
SELECT
    run_time,
    run_time::DATE AS run_date,
    file_id,
    CASE has_rows WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'skipped' END AS outcome
FROM steps
WHERE run_time >= (SELECT first_run FROM run_period)
