SELECT service, code, code_count, label, category, category_count, pct_of_category
FROM inclusive_reports
