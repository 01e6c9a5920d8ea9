SELECT service, category, suggested_group, count(*) AS encounters, count(DISTINCT code) AS codes,
       count(*) / sum(count(*)) OVER (PARTITION BY service, category) * 100 AS pct_of_category,
       count(*) / sum(count(*)) OVER (PARTITION BY service, suggested_group) * 100 AS pct_of_group
FROM classified
GROUP BY service, category, suggested_group
