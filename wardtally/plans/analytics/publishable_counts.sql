WITH cells AS (
    SELECT district, year(attended_at)::INT AS year, category, count(*) AS seen
    FROM classified LEFT JOIN facilities USING (facility_id)
    GROUP BY ALL
),
totalled AS (
    SELECT *, sum(seen) OVER sheet::BIGINT AS total,
           coalesce(list(seen) FILTER (seen < 5) OVER sheet, []) AS hidden
    FROM cells
    WINDOW sheet AS (PARTITION BY district, year)
)
SELECT district, year, category, CASE WHEN seen >= 5 THEN seen END AS encounters,
       CASE WHEN total < 5 OR len(hidden) = 1 OR list_distinct(hidden) IN ([1], [4]) THEN NULL
            ELSE total END AS district_encounters
FROM totalled
