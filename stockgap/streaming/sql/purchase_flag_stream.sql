-- uses: timely_targets, timely_lines
SELECT
    ddate,
    t.similars_code,
    count(create_date) AS line_count,
    max(if(l.sign_defecture = 1, 1, 0)) AS sign_defecture,
    min(create_date) AS first_listed
FROM (
    SELECT DISTINCT ddate, similars_code FROM timely_targets WHERE buffer_cfo > 0 OR buffer_ufo > 0
) t
LEFT JOIN (SELECT DISTINCT similars_code, create_date, sign_defecture FROM timely_lines) l
    ON l.similars_code = t.similars_code AND create_date::DATE = ddate
GROUP BY ALL
