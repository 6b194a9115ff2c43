SELECT
    order_id,
    sum(payment_value)::DECIMAL(18, 2) AS total_payment_value,
    max(payment_installments) AS max_installments
FROM raw_order_payments
WHERE order_id IS NOT NULL
GROUP BY ALL
