SELECT service, source_row, status, code, label, correction_id FROM corrected
