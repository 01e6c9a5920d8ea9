SELECT district, category,
       count(*) FILTER (service = 'outpatient') AS outpatient,
       count(*) FILTER (service = 'emergency') AS emergency,
       count(*) FILTER (service = 'inpatient') AS inpatient,
       count(*) FILTER (service = 'surgery') AS surgery,
       count(*) AS encounters,
       count(*) / sum(count(*)) OVER (PARTITION BY district) * 100 AS pct_of_district
FROM classified LEFT JOIN facilities USING (facility_id)
GROUP BY district, category
