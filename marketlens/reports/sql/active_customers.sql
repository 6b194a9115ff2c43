-- The exact counts that the sketches estimate.
-- uses: completed_sales, stg_customers
WITH placed AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS in_month, * RENAME (state AS in_state)
    FROM completed_sales JOIN stg_customers USING (customer_id)
)
SELECT
    coalesce(in_month, '(all)') AS month,
    coalesce(in_state, '(all)') AS state,
    count(*) AS items,
    count(DISTINCT customer_unique_id) AS customers,
    count(DISTINCT seller_id) AS sellers
FROM placed
WHERE in_month IS NOT NULL AND in_state IS NOT NULL
GROUP BY CUBE (in_month, in_state)
HAVING items > 0
