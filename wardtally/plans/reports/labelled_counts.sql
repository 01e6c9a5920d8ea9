SELECT service, code, code_count, label FROM report_rows
