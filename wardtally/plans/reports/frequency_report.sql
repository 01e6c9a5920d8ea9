SELECT position, code, code_count, label FROM frequency_lists WHERE service = 'emergency'
