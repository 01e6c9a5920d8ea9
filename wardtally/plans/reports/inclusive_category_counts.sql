SELECT service, code, code_count, label, category, category_count FROM inclusive_reports
