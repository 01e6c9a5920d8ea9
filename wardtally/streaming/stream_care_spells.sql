WITH visits AS (
    SELECT patient_id, category, attended_at,
           attended_at > lag(attended_at) OVER in_time + INTERVAL 720 HOUR AS starts_spell
    FROM classified
    WHERE service = 'outpatient'
      AND patient_id IS NOT NULL AND attended_at IS NOT NULL AND category IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id, category ORDER BY attended_at)
),
numbered AS (
    SELECT *,
           count(*) FILTER (starts_spell)
               OVER (PARTITION BY patient_id, category ORDER BY attended_at) AS spell
    FROM visits
)
SELECT patient_id, category, min(attended_at)::DATE AS first_day,
       max(attended_at)::DATE AS last_day, count(*) AS visits
FROM numbered
GROUP BY patient_id, category, spell
