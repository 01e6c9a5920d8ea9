WITH months AS (
    SELECT service, category, date_trunc('month', attended_at)::DATE AS month,
           count(*) AS encounters
    FROM classified
    WHERE attended_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.service, this.category, this.month, this.encounters,
       this.encounters / sum(this.encounters) OVER (PARTITION BY this.service, this.month) * 100
           AS pct_of_month,
       coalesce(max(other.encounters) FILTER (other.month = this.month - INTERVAL 1 MONTH), 0)
           AS previous_month,
       coalesce(max(other.encounters) FILTER (other.month = this.month - INTERVAL 1 YEAR), 0)
           AS previous_year,
       sum(other.encounters) FILTER (year(other.month) = year(this.month))::BIGINT AS year_to_date,
       this.encounters / nullif(previous_year, 0) AS year_ratio
FROM months AS this
JOIN months AS other
    ON other.service = this.service AND other.category IS NOT DISTINCT FROM this.category
   AND other.month <= this.month
GROUP BY this.service, this.category, this.month, this.encounters
