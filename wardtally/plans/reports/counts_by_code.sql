SELECT * FROM code_counts
