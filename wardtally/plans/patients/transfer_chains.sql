-- All stays of a chain lead back to the same first stay, or else into the same loop.
WITH RECURSIVE latest AS (
    SELECT *
    FROM inpatient_stays
    WHERE episode_id IS NOT NULL
    QUALIFY source_row = max(source_row) OVER (PARTITION BY episode_id)
),
links AS (
    SELECT stay.episode_id, coalesce(earlier.episode_id, stay.episode_id) AS reached
    FROM latest AS stay LEFT JOIN latest AS earlier ON earlier.episode_id = stay.previous_episode_id
),
walks AS (
    SELECT * FROM links
    UNION
    SELECT walks.episode_id, links.reached FROM walks JOIN links ON links.episode_id = walks.reached
),
origins AS (
    SELECT episode_id, min(reached) AS origin
    FROM walks
    WHERE reached IN (SELECT episode_id FROM walks WHERE reached = episode_id)
    GROUP BY episode_id
)
SELECT min(episode_id) AS chain_id, count(*) AS stays, min(attended_at)::DATE AS first_day,
       max(discharged_at)::DATE AS last_day,
       first(codigo_diagnostico_alta ORDER BY attended_at DESC NULLS LAST, episode_id DESC) FILTER (
           validacion_internacion = 'INTERNACION'
           AND codigo_diagnostico_alta IS NOT NULL AND texto_diagnostico_alta IS NOT NULL
       ) AS final_code
FROM latest JOIN origins USING (episode_id)
GROUP BY origin
