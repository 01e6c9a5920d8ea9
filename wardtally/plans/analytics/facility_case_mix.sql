WITH kept AS (
    SELECT service, facility_id, category,
           {
               'service': service,
               'care_level': care_level,
               'age_band': CASE WHEN age BETWEEN 0 AND 4 THEN '0-4'
                                WHEN age BETWEEN 5 AND 14 THEN '5-14'
                                WHEN age BETWEEN 15 AND 44 THEN '15-44'
                                WHEN age BETWEEN 45 AND 59 THEN '45-59'
                                WHEN age BETWEEN 60 AND 120 THEN '60-120'
                                ELSE 'unknown' END
           }::VARCHAR AS stratum
    FROM classified JOIN facilities USING (facility_id)
    WHERE category IS NOT NULL
),
rates AS (
    SELECT stratum, category, count(*) / sum(count(*)) OVER (PARTITION BY stratum) AS rate
    FROM kept
    GROUP BY stratum, category
),
loads AS (SELECT service, facility_id, stratum, count(*) AS seen FROM kept GROUP BY ALL),
expectations AS (
    SELECT service, facility_id, category, sum(seen * rate) AS expected
    FROM loads JOIN rates USING (stratum)
    GROUP BY ALL
)
SELECT service, facility_id, category, coalesce(seen, 0) AS observed, expected,
       coalesce(seen, 0) / expected AS ratio
FROM expectations
LEFT JOIN (SELECT service, facility_id, category, count(*) AS seen FROM kept GROUP BY ALL)
    USING (service, facility_id, category)
