WITH labelled AS (
    SELECT DISTINCT l_partkey AS code, l_linestatus AS label,
           count(l_linestatus) OVER (PARTITION BY l_partkey) AS code_count
    FROM lineitem
    WHERE l_returnflag = 'N' AND l_partkey IS NOT NULL
),
totalled AS (
    SELECT code, code_count, label, p_type AS category, p_brand AS subcategory,
           sum(code_count) FILTER (p_type IS NOT NULL)
               OVER (PARTITION BY p_type)::BIGINT AS category_count,
           sum(code_count) OVER ()::BIGINT AS total_count
    FROM labelled LEFT JOIN part ON code = p_partkey
)
SELECT row_number() OVER (
           ORDER BY category_count DESC NULLS LAST, category NULLS LAST,
                    code_count DESC, code, label NULLS LAST
       ) AS position,
       code, code_count, label, category, subcategory, category_count,
       code_count / nullif(category_count, 0) * 100 AS pct_of_category,
       total_count,
       category_count / nullif(total_count, 0) * 100 AS category_pct_of_total
FROM totalled
