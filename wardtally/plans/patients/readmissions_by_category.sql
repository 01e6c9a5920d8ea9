WITH stays AS (
    SELECT *, codigo_diagnostico_alta AS code
    FROM inpatient_stays
    WHERE source_row IN (
        SELECT max(source_row)
        FROM counted
        WHERE service = 'inpatient'
          AND episode_id IS NOT NULL AND patient_id IS NOT NULL AND attended_at IS NOT NULL
        GROUP BY episode_id
    )
),
followed AS (
    SELECT stay.code, count(later.episode_id) > 0 AS came_back,
           count(*) FILTER (later.code = stay.code) > 0 AS with_code
    FROM stays AS stay
    LEFT JOIN stays AS later
        ON later.patient_id = stay.patient_id AND later.previous_episode_id IS NULL
       AND later.attended_at > stay.discharged_at
       AND later.attended_at <= stay.discharged_at + INTERVAL 720 HOUR
    WHERE stay.discharged_at >= stay.attended_at
    GROUP BY stay.episode_id, stay.code
)
SELECT category, count(*) AS discharges, count(*) FILTER (came_back) AS readmitted,
       count(*) FILTER (with_code) AS same_code, readmitted / discharges * 100 AS pct_readmitted
FROM followed LEFT JOIN entries USING (code)
GROUP BY category
