SELECT service, code, code_count, label, position FROM frequency_lists
