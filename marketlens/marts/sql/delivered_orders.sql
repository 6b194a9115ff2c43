-- uses: fact_orders, stg_customers
SELECT DISTINCT ON (order_id)
    order_id, customer_id, customer_unique_id, order_purchase_timestamp,
    total_payment_value, is_late, zip_code, city, state
FROM fact_orders JOIN stg_customers USING (customer_id)
WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL
    AND customer_unique_id IS NOT NULL
ORDER BY ALL NULLS FIRST
