WITH months AS (
    SELECT service, month, category,
           count(*) FILTER (loaded_at < month + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS at_close,
           count(*) FILTER (loaded_at >= month + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS late,
           count(*) AS encounters
    FROM (SELECT *, date_trunc('month', attended_at)::DATE AS month FROM classified)
    WHERE month IS NOT NULL
    GROUP BY service, month, category
)
SELECT *, at_close / nullif(sum(at_close) OVER whole_month, 0) * 100 AS pct_at_close,
       encounters / sum(encounters) OVER whole_month * 100 AS pct_final
FROM months
WINDOW whole_month AS (PARTITION BY service, month)
