WITH regrouped AS (
    SELECT code, code_count, label, suggested_group AS category, subcategory,
           sum(code_count) OVER (PARTITION BY suggested_group)::BIGINT AS category_count,
           sum(code_count) OVER ()::BIGINT AS total_count
    FROM report_rows
    WHERE service = 'surgery' AND suggested_group IS NOT NULL
)
SELECT row_number() OVER (
           ORDER BY category_count DESC, code_count DESC, code, label NULLS LAST
       ) AS position,
       code, code_count, label, category, subcategory, category_count,
       code_count / nullif(category_count, 0) * 100 AS pct_of_category,
       total_count,
       category_count / nullif(total_count, 0) * 100 AS category_pct_of_total
FROM regrouped
