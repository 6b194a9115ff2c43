-- uses: cohort_retention
SELECT
    avg(retention_rate_pct) FILTER (months_since_first = 1) AS month1_pct,
    avg(retention_rate_pct) FILTER (months_since_first = 2) AS month2_pct,
    month1_pct - month2_pct AS drop_points
FROM cohort_retention
HAVING drop_points IS NOT NULL
