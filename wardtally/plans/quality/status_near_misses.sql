SELECT service, status, count(*) AS row_count,
       count(*) FILTER (code IS NOT NULL AND label IS NOT NULL) AS lost_encounters,
       count(DISTINCT facility_id) AS facilities
FROM delivered
WHERE status <> kept_status
  AND lower(regexp_replace(strip_accents(status), '[^A-Za-z0-9]', '', 'g'))
      = lower(regexp_replace(kept_status, '[^A-Za-z0-9]', '', 'g'))
GROUP BY service, status
