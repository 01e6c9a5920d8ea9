WITH totalled AS (
    SELECT service, code, code_count, min(label) AS label, category, subcategory,
           sum(code_count) FILTER (category IS NOT NULL)
               OVER (PARTITION BY service, category)::BIGINT AS category_count,
           sum(code_count) OVER (PARTITION BY service)::BIGINT AS total_count
    FROM report_rows
    GROUP BY service, code, code_count, category, subcategory
)
SELECT service,
       row_number() OVER (
           PARTITION BY service
           ORDER BY category_count DESC NULLS LAST, category NULLS LAST, code_count DESC, code
       ) AS position,
       code, code_count, label, category, subcategory, category_count,
       code_count / nullif(category_count, 0) * 100 AS pct_of_category,
       total_count,
       category_count / nullif(total_count, 0) * 100 AS category_pct_of_total
FROM totalled
