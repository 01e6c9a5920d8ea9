SELECT * EXCLUDE (service) FROM inclusive_reports WHERE service = 'outpatient'
