WITH weeks AS (
    SELECT service, category, date_trunc('week', attended_at)::DATE AS week, count(*) AS encounters
    FROM classified
    WHERE attended_at IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT this.service, this.category, this.week, this.encounters,
           coalesce(earlier.encounters, 0) AS seen
    FROM (SELECT *, week - 7 * unnest(range(1, 9))::INT AS earlier_week FROM weeks) AS this
    LEFT JOIN weeks AS earlier
        ON earlier.service = this.service AND earlier.category = this.category
       AND earlier.week = this.earlier_week
    WHERE EXISTS (FROM weeks WHERE service = this.service AND week = this.earlier_week)
)
SELECT service, category, week, encounters, avg(seen) AS baseline_mean,
       stddev_samp(seen) AS baseline_sd
FROM baselines
GROUP BY service, category, week, encounters
-- "Above the mean by more than three standard deviations", squared and cleared of fractions.
HAVING count(*) = 8 AND encounters >= 5 AND 8 * encounters > sum(seen)
   AND 7 * (8 * encounters - sum(seen)) * (8 * encounters - sum(seen))
       > 72 * (8 * sum(seen * seen) - sum(seen) * sum(seen))
