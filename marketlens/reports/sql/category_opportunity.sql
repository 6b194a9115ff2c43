-- uses: category_revenue, category_repeat_rate
SELECT
    category, order_count, total_revenue, cohort_size, return_rate_pct, overall_rate_pct,
    (median(total_revenue::DOUBLE) OVER ())::DECIMAL(18, 2) AS median_revenue,
    (total_revenue > median_revenue AND return_rate_pct > overall_rate_pct) IS TRUE
        AS is_opportunity
FROM category_revenue JOIN category_repeat_rate USING (category)
