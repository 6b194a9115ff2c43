-- uses: stg_order_items, stg_orders, order_payment_totals
SELECT
    md5(concat(
        strlen(order_id) || ':' || order_id,
        '|',
        strlen(order_item_id::VARCHAR) || ':' || order_item_id
    )) AS order_item_sk,
    order_id, order_item_id, customer_id, product_id, seller_id,
    stg_orders.* EXCLUDE (order_id, customer_id),
    shipping_limit_date, price, freight_value, total_payment_value, max_installments,
    date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS delivery_days,
    date_sub('day', order_purchase_timestamp, order_estimated_delivery_date)
        AS estimated_delivery_days,
    (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE AS is_late
FROM stg_order_items
LEFT JOIN stg_orders USING (order_id)
LEFT JOIN order_payment_totals USING (order_id)
