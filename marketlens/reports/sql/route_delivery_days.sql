-- The delivery days of every route, in order, whose percentiles the sketches estimate.
-- uses: completed_sales, dim_sellers, stg_customers
SELECT
    dim_sellers.state AS seller_state,
    stg_customers.state AS customer_state,
    list(delivery_days ORDER BY delivery_days) AS days
FROM completed_sales
JOIN dim_sellers USING (seller_id)
JOIN stg_customers USING (customer_id)
WHERE delivery_days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
