SELECT service, source_row, status, code, label FROM extracts
