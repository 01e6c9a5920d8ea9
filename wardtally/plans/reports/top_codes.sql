SELECT service, position, code, code_count, label FROM frequency_lists WHERE position <= 5
