WITH labelled AS (
    SELECT DISTINCT service, facility_id, code, label, category,
           count(label) OVER (PARTITION BY service, facility_id, code) AS code_count
    FROM eligible JOIN entries USING (code)
    WHERE facility_id IS NOT NULL AND category IS NOT NULL
),
totalled AS (
    SELECT *, sum(code_count) OVER (PARTITION BY service, facility_id, category) AS category_count
    FROM labelled
),
ordered AS (
    SELECT service, facility_id, category, row_number() OVER report AS position,
           category IS DISTINCT FROM lag(category) OVER report AS starts_run
    FROM totalled
    WINDOW report AS (
        PARTITION BY service, facility_id
        ORDER BY category_count DESC, code_count DESC, code, label NULLS LAST
    )
),
runs AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY service, facility_id ORDER BY position) AS run
    FROM ordered
)
SELECT service, facility_id, 'category' AS span_kind, category,
       min(position) AS first_position, max(position) AS last_position
FROM runs
GROUP BY service, facility_id, category, run
HAVING count(*) > 1
UNION ALL
SELECT service, facility_id, 'report', NULL, 1, max(position)
FROM runs
GROUP BY service, facility_id
