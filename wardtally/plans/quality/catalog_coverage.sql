WITH uses AS (
    SELECT service, code, count(*) OVER (PARTITION BY code) AS users
    FROM (SELECT DISTINCT service, code FROM counted)
),
offered AS (
    SELECT unnest((SELECT list(service) FROM services)) AS service, code, category
    FROM entries
    WHERE category IS NOT NULL
)
SELECT service, category, count(*) AS catalog_codes, count(users) AS used_codes,
       count(*) FILTER (users = 1) AS exclusive_codes, count(users) / count(*) * 100 AS pct_used
FROM offered LEFT JOIN uses USING (service, code)
GROUP BY service, category
