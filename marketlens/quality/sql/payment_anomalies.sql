-- uses: stg_order_payments
SELECT 'nonpositive_payments' AS check_name, * FROM stg_order_payments WHERE payment_value <= 0
UNION ALL
SELECT 'high_value_payments', * FROM stg_order_payments WHERE payment_value > 5000
UNION ALL
SELECT 'excess_installments', * FROM stg_order_payments WHERE payment_installments > 12
