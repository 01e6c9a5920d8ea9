SELECT * FROM inclusive_reports
