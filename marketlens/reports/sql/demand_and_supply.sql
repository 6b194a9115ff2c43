-- uses: stg_customers, dim_sellers
SELECT *, round(customers / nullif(sellers, 0))::BIGINT AS customer_per_seller
FROM (
    SELECT
        state,
        count(DISTINCT customer_unique_id) AS customers,
        (SELECT count(*) FROM dim_sellers WHERE dim_sellers.state = stg_customers.state) AS sellers
    FROM stg_customers
    GROUP BY state
)
WHERE state IS NOT NULL AND customers >= 100
