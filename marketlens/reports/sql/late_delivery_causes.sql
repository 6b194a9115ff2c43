-- uses: fact_orders
SELECT
    seller_id,
    count(*) AS delivered_items,
    count(*) FILTER (is_late) AS late_items,
    count(*) FILTER (is_late AND order_delivered_carrier_date > shipping_limit_date) AS by_seller,
    count(*) FILTER (is_late AND order_delivered_carrier_date <= shipping_limit_date) AS by_carrier,
    late_items - by_seller - by_carrier AS by_unknown
FROM fact_orders
WHERE order_status = 'delivered' AND seller_id IS NOT NULL
GROUP BY seller_id
HAVING late_items > 0
