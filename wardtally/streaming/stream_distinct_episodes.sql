SELECT code, category,
       count(DISTINCT episode_id) + count(*) FILTER (episode_id IS NULL) AS encounters
FROM classified
WHERE service = 'outpatient'
GROUP BY code, category
