WITH missing AS (
    SELECT service, facility_id, (DATE '2022-01-01' + to_months(step::INT))::DATE AS month
    FROM (
        SELECT service, facility_id, unnest(range(36)) AS step
        FROM (
            SELECT facility_id, unnest((SELECT list(service) FROM services)) AS service
            FROM facilities
        )
    )
    EXCEPT
    SELECT service, facility_id, date_trunc('month', attended_at)::DATE FROM extracts
),
stretches AS (
    SELECT *,
           year(month) * 12 + month(month)
               - row_number() OVER (PARTITION BY service, facility_id ORDER BY month) AS stretch
    FROM missing
)
SELECT service, facility_id, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS months
FROM stretches
GROUP BY service, facility_id, stretch
