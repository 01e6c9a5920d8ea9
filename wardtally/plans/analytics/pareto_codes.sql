WITH ranked AS (
    SELECT service, row_number() OVER ranking AS position, code, count(*) AS encounters,
           sum(count(*)) OVER ranking::BIGINT AS running_encounters,
           sum(count(*)) OVER (PARTITION BY service) AS total
    FROM counted
    GROUP BY service, code
    WINDOW ranking AS (PARTITION BY service ORDER BY count(*) DESC, code)
)
SELECT * EXCLUDE (total), running_encounters / total * 100 AS running_pct,
       CASE WHEN (running_encounters - encounters) * 100 < total * 80 THEN 'A'
            WHEN (running_encounters - encounters) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
