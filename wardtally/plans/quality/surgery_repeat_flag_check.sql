WITH expected AS (
    SELECT source_row, episode_id, validar_repetidos AS status,
           CASE WHEN row_number() OVER (PARTITION BY episode_id ORDER BY source_row) = 1
                THEN 'NO REPETIDO' ELSE 'REPETIDO' END AS expected_status,
           count(*) OVER (PARTITION BY episode_id) AS episode_rows
    FROM surgery_cases
    WHERE episode_id IS NOT NULL
)
SELECT source_row, episode_id, status, expected_status,
       CASE WHEN expected_status = 'NO REPETIDO' THEN 'missed'
            WHEN status = 'NO REPETIDO' THEN 'extra'
            ELSE 'none' END AS effect,
       episode_rows
FROM expected
WHERE status IS DISTINCT FROM expected_status
