WITH paid AS (
    SELECT
        order_id,
        coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS payment_total,
        max(payment_sequential) AS max_sequential
    FROM raw_order_payments
    GROUP BY ALL
),
owed AS (
    SELECT order_id, coalesce(sum(price + freight_value), 0)::DECIMAL(18, 2) AS item_total
    FROM raw_order_items
    GROUP BY ALL
)
SELECT order_id, payment_total, item_total, max_sequential
FROM paid FULL JOIN owed USING (order_id)
WHERE order_id IS NOT NULL
