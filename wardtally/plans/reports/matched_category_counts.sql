SELECT service, code, code_count, label, category, subcategory, category_count FROM matched_reports
