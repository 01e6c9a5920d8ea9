SELECT DISTINCT service, category, category_count FROM matched_reports
