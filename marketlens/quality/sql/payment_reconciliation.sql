-- uses: order_balances
SELECT 'orders_without_payment' AS check_name, *
FROM (SELECT DISTINCT order_id FROM raw_orders) LEFT JOIN order_balances USING (order_id)
WHERE order_id IS NOT NULL AND payment_total IS NULL
UNION ALL
SELECT 'many_payment_orders', * FROM order_balances WHERE max_sequential > 5
UNION ALL
SELECT 'payment_mismatch', * FROM order_balances WHERE abs(payment_total - item_total) > 1
