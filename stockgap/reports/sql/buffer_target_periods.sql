WITH corrected AS (
    SELECT * FROM buffer_targets
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ddate, similars_code, buf_sign
        ORDER BY loaded_at DESC, buffer_cfo DESC NULLS LAST, buffer_ufo DESC NULLS LAST
    )
),
marked AS (
    SELECT
        *,
        lag(ddate) OVER in_order IS DISTINCT FROM ddate - 1
            OR lag(buffer_cfo) OVER in_order IS DISTINCT FROM buffer_cfo
            OR lag(buffer_ufo) OVER in_order IS DISTINCT FROM buffer_ufo AS opens
    FROM corrected
    WINDOW in_order AS (PARTITION BY similars_code, buf_sign ORDER BY ddate)
)
SELECT similars_code, buf_sign, first_day, max(ddate) AS last_day, buffer_cfo, buffer_ufo
FROM (
    SELECT
        *,
        max(ddate) FILTER (opens) OVER (PARTITION BY similars_code, buf_sign ORDER BY ddate)
            AS first_day
    FROM marked
)
GROUP BY ALL
