-- The listing of workbook_export, without file_path.
WITH labelled AS (
    SELECT DISTINCT service, facility_id, code, label, category,
           count(label) OVER (PARTITION BY service, facility_id, code) AS code_count
    FROM eligible LEFT JOIN entries USING (code)
    WHERE facility_id IS NOT NULL AND code IS NOT NULL
),
categories AS (
    SELECT service, facility_id, category, count(*) AS data_rows, sum(code_count) AS category_count
    FROM labelled
    GROUP BY service, facility_id, category
)
SELECT service, facility_id, sum(data_rows)::BIGINT AS data_rows,
       3 * count(category) FILTER (data_rows > 1) AS category_merges,
       sum(category_count)::BIGINT AS total_count
FROM categories
GROUP BY service, facility_id
