SELECT service, 'counted' AS stage, position, code, code_count, label
FROM frequency_lists
UNION ALL BY NAME
SELECT 'classified' AS stage, *
FROM frequency_lists
UNION ALL BY NAME
SELECT 'ordered' AS stage, * EXCLUDE (pct_of_category, total_count, category_pct_of_total)
FROM inclusive_reports
UNION ALL BY NAME
SELECT 'totalled' AS stage, * EXCLUDE (category_pct_of_total)
FROM inclusive_reports
