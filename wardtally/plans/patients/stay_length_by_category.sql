WITH timed AS (
    SELECT category,
           CASE WHEN discharged_at BETWEEN attended_at AND attended_at + INTERVAL 365 DAY
                THEN (epoch_us(discharged_at) - epoch_us(attended_at)) / 86400e6 END AS length
    FROM inpatient_stays LEFT JOIN entries ON code = codigo_diagnostico_alta
    WHERE source_row IN (SELECT source_row FROM counted WHERE service = 'inpatient')
)
SELECT category, count(*) AS stays, count(length) AS timed_stays,
       coalesce(sum(length), 0) AS bed_days,
       quantile_cont(length, 0.5) AS median_days, quantile_cont(length, 0.9) AS p90_days,
       coalesce(sum(length), 0) / nullif(sum(sum(length)) OVER (), 0) * 100 AS pct_of_bed_days
FROM timed
GROUP BY category
