-- uses: stg_orders
SELECT check_name, order_id, COLUMNS('purchase|customer_date|estimated')
FROM (
    SELECT *, unnest([
        CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL
            THEN 'delivered_without_timestamp' END,
        CASE WHEN order_delivered_customer_date < order_purchase_timestamp
            THEN 'delivery_before_purchase' END,
        CASE WHEN order_estimated_delivery_date < order_purchase_timestamp
            THEN 'estimate_before_purchase' END
    ]) AS check_name
    FROM stg_orders
)
WHERE check_name IS NOT NULL
UNION ALL
SELECT 'duplicate_orders', order_id, NULL, NULL, NULL
FROM stg_orders
QUALIFY row_number() OVER (PARTITION BY order_id) > 1
