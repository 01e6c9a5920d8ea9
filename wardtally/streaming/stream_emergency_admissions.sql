SELECT visit.source_row AS emergency_row, stay.source_row AS inpatient_row, visit.patient_id,
       (epoch_us(stay.attended_at) - epoch_us(visit.attended_at)) // 60000000 AS wait_minutes,
       visit.code AS emergency_code, stay.code AS discharge_code
FROM eligible AS visit
JOIN eligible AS stay
    ON stay.patient_id = visit.patient_id
   AND stay.attended_at BETWEEN visit.attended_at AND visit.attended_at + INTERVAL 24 HOUR
WHERE visit.service = 'emergency' AND stay.service = 'inpatient'
