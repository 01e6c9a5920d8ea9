WITH cases AS (
    SELECT DISTINCT patient_id, category
    FROM classified
    WHERE patient_id IS NOT NULL AND category IS NOT NULL
),
everyone AS (SELECT count(DISTINCT patient_id) AS people FROM cases),
twos AS (
    SELECT patient_id, a.category AS category_1, b.category AS category_2
    FROM cases AS a JOIN cases AS b USING (patient_id)
    WHERE a.category < b.category
),
threes AS (
    SELECT twos.*, category AS category_3
    FROM twos JOIN cases USING (patient_id)
    WHERE category > category_2
),
fours AS (
    SELECT threes.*, category AS category_4
    FROM threes JOIN cases USING (patient_id)
    WHERE category > category_3
)
SELECT category_1, category_2, category_3, category_4, set_size, count(*) AS patients,
       count(*) / (SELECT people FROM everyone) * 100 AS pct_of_patients
FROM (
    SELECT *, 2 AS set_size FROM twos
    UNION ALL BY NAME
    SELECT *, 3 AS set_size FROM threes
    UNION ALL BY NAME
    SELECT *, 4 AS set_size FROM fours
)
GROUP BY category_1, category_2, category_3, category_4, set_size
HAVING count(*) >= 5 AND count(*) * 500 >= (SELECT people FROM everyone)
