WITH uncategorised AS (
    SELECT *, count(*) OVER (PARTITION BY code, label) AS label_rows
    FROM classified
    WHERE category IS NULL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, code) AS position, code,
       CASE WHEN catalog_row IS NULL THEN 'not_in_catalog' ELSE 'blank_category' END AS reason,
       count(*) AS encounters, count(DISTINCT service) AS services,
       first(label ORDER BY label_rows DESC, label) AS usual_label,
       min(loaded_at)::DATE AS first_loaded
FROM uncategorised
GROUP BY code, catalog_row
