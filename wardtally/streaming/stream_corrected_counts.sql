SELECT service, code, count(*) AS encounters, count(correction_id) AS recoded
FROM corrected
WHERE status = kept_status AND code IS NOT NULL AND label IS NOT NULL
GROUP BY service, code
