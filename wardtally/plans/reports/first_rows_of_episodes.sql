SELECT service, status, code, label, episode_id, source_row
FROM extracts
WHERE episode_id IS NOT NULL
QUALIFY source_row = min(source_row) OVER (PARTITION BY service, episode_id)
