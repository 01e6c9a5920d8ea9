SELECT service,
       row_number() OVER (PARTITION BY service ORDER BY sum(code_count) DESC, category) AS position,
       category, count(DISTINCT code) AS codes, sum(code_count)::BIGINT AS category_count
FROM report_rows
WHERE category IS NOT NULL
GROUP BY service, category
