SELECT service, episode_id, count(*) AS row_count, min(source_row) AS first_row,
       count(DISTINCT loaded_at) AS deliveries, count(DISTINCT [code, label]) AS versions,
       CASE WHEN versions = 1 THEN 'resent' ELSE 'changed' END AS kind
FROM eligible
WHERE episode_id IS NOT NULL
GROUP BY service, episode_id
HAVING count(*) > 1
