-- uses: stg_order_payments, stg_orders
WITH months AS (
    SELECT order_id, strftime(min(order_purchase_timestamp), '%Y-%m') AS month
    FROM stg_orders
    GROUP BY ALL
)
SELECT
    month, payment_type, payment_installments,
    count(*) AS payments,
    count(DISTINCT order_id) AS orders,
    sum(payment_value)::DECIMAL(18, 2) AS total_value,
    round(
        (100 * total_value / sum(total_value) OVER (PARTITION BY month))::DECIMAL(28, 11), 2
    )::DOUBLE AS share_pct
FROM stg_order_payments JOIN months USING (order_id)
WHERE payment_value > 0 AND month IS NOT NULL
GROUP BY month, payment_type, payment_installments
