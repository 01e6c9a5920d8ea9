SELECT service, code, label, source_row FROM eligible
