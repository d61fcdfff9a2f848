-- The default run of the daily job.
SELECT TIMESTAMP '2024-03-01 06:12:00' AS first_run, TIMESTAMP '2024-03-01 06:12:00' AS last_run
