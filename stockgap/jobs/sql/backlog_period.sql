SELECT TIMESTAMP '2024-02-01 06:12:00' AS first_run, TIMESTAMP '2024-03-04 06:12:00' AS last_run
