SELECT service, status, code, label, source_row FROM extracts WHERE service = 'surgery'
