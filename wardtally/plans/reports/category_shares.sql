SELECT DISTINCT service, category, category_count, total_count, category_pct_of_total
FROM inclusive_reports
