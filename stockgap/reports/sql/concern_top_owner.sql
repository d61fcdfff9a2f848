WITH RECURSIVE owners AS (
    SELECT concern_name, first(main_concern_name ORDER BY n DESC, main_concern_name) AS owned_by
    FROM (
        SELECT concern_name, main_concern_name, count(*) AS n
        FROM product_master WHERE main_concern_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
    HAVING owned_by <> concern_name
),
walks (concern_name, reached, passed) AS (
    SELECT DISTINCT concern_name, concern_name, []::TEXT[] FROM product_master
    UNION ALL
    SELECT w.concern_name, owned_by, list_append(passed, reached)
    FROM walks w
    JOIN owners o ON o.concern_name = w.reached
    WHERE NOT list_contains(passed, reached)
)
SELECT concern_name, reached AS top_owner, len(passed)::INT AS hops
FROM (SELECT DISTINCT concern_name FROM product_master WHERE concern_name IS NOT NULL)
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT concern_name FROM owners)) USING (concern_name)
