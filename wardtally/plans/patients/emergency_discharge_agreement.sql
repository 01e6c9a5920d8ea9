WITH matched AS (
    SELECT visit.category AS emergency_category, stay.category AS discharge_category,
           visit.code = stay.code AS agrees
    FROM classified AS stay
    JOIN classified AS visit
        ON visit.patient_id = stay.patient_id
       AND visit.attended_at BETWEEN stay.attended_at - INTERVAL 48 HOUR AND stay.attended_at
    WHERE stay.service = 'inpatient' AND visit.service = 'emergency'
    QUALIFY row_number() OVER (
        PARTITION BY stay.source_row ORDER BY visit.attended_at DESC, visit.source_row DESC
    ) = 1
)
SELECT emergency_category, discharge_category, count(*) AS stays,
       count(*) FILTER (agrees) AS same_code,
       count(*) / sum(count(*)) OVER (PARTITION BY emergency_category) * 100
           AS pct_of_emergency_category
FROM matched
GROUP BY emergency_category, discharge_category
