SELECT service, code, code_count, label, category, subcategory FROM report_rows
