WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY service, year ORDER BY encounters DESC) AS code_rank
    FROM (
        SELECT service, year(attended_at)::INT AS year, code, count(*) AS encounters
        FROM counted
        WHERE attended_at IS NOT NULL
        GROUP BY ALL
    )
)
SELECT ranked.*, earlier.code_rank AS previous_rank,
       earlier.code_rank - ranked.code_rank AS places_gained
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.service = ranked.service AND earlier.code = ranked.code
   AND earlier.year = ranked.year - 1
