SELECT *
FROM (
    SELECT 'orphan_sellers' AS check_name, seller_id AS entity_id
    FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION
    SELECT 'single_order_sellers', seller_id
    FROM raw_order_items
    GROUP BY seller_id
    HAVING count(DISTINCT order_id) = 1
    UNION
    SELECT 'orphan_customers', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION
    SELECT 'surplus_customer_ids', customer_id
    FROM raw_customers
    WHERE customer_unique_id IS NOT NULL
    QUALIFY customer_id > min(customer_id) OVER (PARTITION BY customer_unique_id)
)
WHERE entity_id IS NOT NULL
