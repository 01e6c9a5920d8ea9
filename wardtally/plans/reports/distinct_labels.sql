SELECT DISTINCT service, code, label FROM eligible WHERE code IS NOT NULL
