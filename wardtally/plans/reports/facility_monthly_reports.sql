WITH labelled AS (
    SELECT DISTINCT service, facility_id, month, code, label,
           count(label) OVER (PARTITION BY service, facility_id, month, code) AS code_count
    FROM (SELECT *, date_trunc('month', attended_at)::DATE AS month FROM eligible)
    WHERE code IS NOT NULL
),
totalled AS (
    SELECT *,
           sum(code_count) FILTER (category IS NOT NULL)
               OVER (PARTITION BY service, facility_id, month, category)::BIGINT AS category_count,
           sum(code_count) OVER (PARTITION BY service, facility_id, month)::BIGINT AS total_count
    FROM labelled LEFT JOIN entries USING (code)
)
SELECT service, facility_id, month,
       row_number() OVER (
           PARTITION BY service, facility_id, month
           ORDER BY category_count DESC NULLS LAST, category NULLS LAST,
                    code_count DESC, code, label NULLS LAST
       ) AS position,
       code, code_count, label, category, subcategory, category_count,
       code_count / nullif(category_count, 0) * 100 AS pct_of_category,
       total_count,
       category_count / nullif(total_count, 0) * 100 AS category_pct_of_total
FROM totalled
