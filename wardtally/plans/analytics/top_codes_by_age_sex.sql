WITH codes AS (
    SELECT service,
           CASE WHEN age BETWEEN 0 AND 4 THEN '0-4'
                WHEN age BETWEEN 5 AND 14 THEN '5-14'
                WHEN age BETWEEN 15 AND 44 THEN '15-44'
                WHEN age BETWEEN 45 AND 59 THEN '45-59'
                WHEN age BETWEEN 60 AND 120 THEN '60-120'
                ELSE 'unknown' END AS age_band,
           CASE WHEN sex IN ('F', 'f', 'M', 'm') THEN upper(sex) ELSE 'unknown' END AS sex_group,
           code, count(*) AS encounters
    FROM counted
    GROUP BY ALL
)
SELECT service, age_band, sex_group AS sex,
       row_number() OVER (peers ORDER BY encounters DESC, code) AS position,
       code, encounters, encounters / sum(encounters) OVER peers * 100 AS pct_of_group
FROM codes
WINDOW peers AS (PARTITION BY service, age_band, sex_group)
QUALIFY position <= 10
