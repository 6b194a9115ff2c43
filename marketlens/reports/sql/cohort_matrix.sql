-- uses: cohort_retention
SELECT cohort, offsets, [cells[step] FOR step IN offsets] AS rates
FROM (
    SELECT
        strftime(cohort_month, '%Y-%m') AS cohort,
        (SELECT list_sort(list(DISTINCT months_since_first)) FROM cohort_retention) AS offsets,
        map(
            list(months_since_first), list(round(retention_rate_pct::DECIMAL(5, 2), 1)::DOUBLE)
        ) AS cells
    FROM cohort_retention
    GROUP BY cohort_month
)
