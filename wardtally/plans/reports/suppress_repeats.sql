WITH marked AS (
    SELECT *,
           category IS DISTINCT FROM lag(category) OVER (PARTITION BY service ORDER BY position)
               AS starts_run
    FROM matched_reports
)
SELECT * EXCLUDE (starts_run) REPLACE (
    CASE WHEN starts_run THEN category END AS category,
    CASE WHEN starts_run THEN category_count END AS category_count,
    CASE WHEN position = 1 THEN total_count END AS total_count,
    CASE WHEN starts_run THEN category_pct_of_total END AS category_pct_of_total
)
FROM marked
