SELECT service, code, code_count, label, category, position FROM inclusive_reports
