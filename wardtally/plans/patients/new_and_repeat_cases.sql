WITH dated AS (
    SELECT *, attended_at = min(attended_at) OVER (PARTITION BY patient_id, code) AS is_first
    FROM classified
    WHERE patient_id IS NOT NULL AND attended_at IS NOT NULL
)
SELECT category, date_trunc('month', attended_at)::DATE AS month, count(*) AS encounters,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT (patient_id, code)) FILTER (is_first) AS new_cases,
       encounters - new_cases AS repeat_encounters
FROM dated
GROUP BY 1, 2
