WITH nodes AS (
    SELECT (4 - bit_count(grouping(service, category, subcategory, code)))::INT AS depth,
           service, category, subcategory, code,
           count(*) AS encounters, count(DISTINCT code) AS codes
    FROM classified
    GROUP BY ROLLUP (service, category, subcategory, code)
    HAVING count(*) > 0
)
SELECT *,
       CASE WHEN depth > 0 THEN encounters / sum(encounters) OVER siblings * 100 END
           AS pct_of_parent
FROM nodes
WINDOW siblings AS (
    PARTITION BY depth,
                 CASE WHEN depth > 1 THEN service END,
                 CASE WHEN depth > 2 THEN category END,
                 CASE WHEN depth > 3 THEN subcategory END
)
