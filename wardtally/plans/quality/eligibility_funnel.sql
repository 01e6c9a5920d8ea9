WITH sorted AS (
    SELECT *, status IS NOT DISTINCT FROM kept_status AS kept,
           code IS NOT NULL AND label IS NOT NULL AS complete
    FROM delivered LEFT JOIN entries USING (code)
)
SELECT service, facility_id, count(*) AS rows_read,
       count(*) FILTER (NOT kept) AS wrong_status,
       count(*) FILTER (kept AND code IS NULL) AS no_code,
       count(*) FILTER (kept AND code IS NOT NULL AND label IS NULL) AS no_label,
       count(*) FILTER (kept AND complete AND category IS NULL) AS uncategorised,
       count(*) FILTER (kept AND complete AND category IS NOT NULL) AS categorised
FROM sorted
GROUP BY service, facility_id
