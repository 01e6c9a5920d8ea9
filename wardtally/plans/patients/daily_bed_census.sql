WITH midnights AS (
    SELECT classified.*, discharged_at,
           unnest(generate_series(classified.attended_at::DATE, discharged_at, INTERVAL 1 DAY))
               AS midnight
    FROM classified JOIN inpatient_stays USING (source_row)
    WHERE service = 'inpatient' AND classified.patient_id IS NOT NULL
      AND discharged_at <= classified.attended_at + INTERVAL 365 DAYS
),
beds AS (
    SELECT facility_id, midnight::DATE AS census_date, category
    FROM midnights
    WHERE attended_at <= midnight AND midnight < discharged_at
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, midnight ORDER BY attended_at DESC, source_row DESC
    ) = 1
)
SELECT facility_id, census_date, category, count(*) AS patients,
       sum(count(*)) OVER (PARTITION BY facility_id, census_date)::BIGINT AS occupied_beds,
       patients / occupied_beds * 100 AS pct_of_beds
FROM beds
GROUP BY facility_id, census_date, category
