SELECT service, 'inclusive' AS variant, * EXCLUDE (service)
FROM inclusive_reports
WHERE service <> 'emergency'
UNION ALL
SELECT service, 'matched', * EXCLUDE (service)
FROM matched_reports
WHERE service = 'emergency'
