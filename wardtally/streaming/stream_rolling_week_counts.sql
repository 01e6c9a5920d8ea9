SELECT first_day, first_day + 6 AS last_day, category, count(*) AS encounters,
       count(*) FILTER (loaded_at > attended_at + INTERVAL 168 HOUR) AS late_encounters
FROM (
    SELECT *, attended_at::DATE - unnest(range(7))::INT AS first_day
    FROM classified
    WHERE service = 'emergency' AND attended_at IS NOT NULL
)
GROUP BY first_day, category
