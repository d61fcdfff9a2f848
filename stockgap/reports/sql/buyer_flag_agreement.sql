-- uses: positions
SELECT
    ddate,
    count(*) FILTER (short AND flagged) AS both_count,
    count(*) FILTER (short AND NOT flagged) AS short_only,
    count(*) FILTER (NOT short AND flagged) AS flagged_only,
    count(*) FILTER (NOT short AND NOT flagged) AS neither_count,
    both_count / nullif(count(*) FILTER (short), 0) AS noticed_share
FROM (
    SELECT *, EXISTS (
        FROM purchase_lists l
        WHERE l.similars_code = p.similars_code AND create_date::DATE = ddate AND sign_defecture = 1
    ) AS flagged
    FROM (SELECT ddate, similars_code, max(no_product) = 1 AS short FROM positions GROUP BY ALL) p
)
GROUP BY ddate
