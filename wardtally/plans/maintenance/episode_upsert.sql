SELECT service, episode_id, source_row, patient_id, code, label,
       min(loaded_at) OVER episode::DATE AS first_loaded
FROM eligible
WHERE episode_id IS NOT NULL
WINDOW episode AS (PARTITION BY service, episode_id)
QUALIFY row_number() OVER (episode ORDER BY loaded_at DESC, source_row DESC) = 1
