SELECT * EXCLUDE (service) FROM matched_reports WHERE service = 'inpatient'
