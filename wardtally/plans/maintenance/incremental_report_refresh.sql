SELECT report.*, last_loaded
FROM inclusive_reports AS report
JOIN (SELECT service, code, label, max(loaded_at)::DATE AS last_loaded FROM eligible GROUP BY ALL)
    AS latest
    ON latest.service = report.service AND latest.code = report.code
   AND latest.label IS NOT DISTINCT FROM report.label
