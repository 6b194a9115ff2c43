-- uses: fact_orders
SELECT * FROM fact_orders WHERE order_status = 'delivered' AND total_payment_value IS NOT NULL
