SELECT service, code, code_count, label, total_count FROM inclusive_reports
