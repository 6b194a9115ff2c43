-- uses: completed_sales, categorised_products, customer_summary
WITH earliest AS (
    SELECT DISTINCT ON (customer_unique_id)
        customer_unique_id, order_purchase_timestamp, order_id, order_item_id, category
    FROM completed_sales
    JOIN stg_customers USING (customer_id)
    JOIN categorised_products USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL
    ORDER BY ALL NULLS FIRST
)
SELECT
    category,
    count(*) AS cohort_size,
    count(*) FILTER (total_orders > 1) AS returned,
    round((100 * returned / cohort_size)::DECIMAL(28, 9), 1)::DOUBLE AS return_rate_pct,
    100 * sum(returned) OVER () / sum(cohort_size) OVER () AS overall_rate_pct,
    return_rate_pct > overall_rate_pct AS above_average
FROM earliest JOIN customer_summary USING (customer_unique_id)
GROUP BY category
HAVING cohort_size >= 50
