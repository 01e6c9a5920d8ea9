WITH cases AS (
    SELECT patient_id, code, count(*) OVER (PARTITION BY code) AS with_code
    FROM (
        SELECT DISTINCT patient_id, code
        FROM classified
        WHERE patient_id IS NOT NULL AND catalog_row IS NOT NULL
    )
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients,
       a.with_code AS patients_a, b.with_code AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM cases) / (a.with_code * b.with_code)
           AS lift
FROM cases AS a JOIN cases AS b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.with_code, b.with_code
HAVING count(*) >= 5
