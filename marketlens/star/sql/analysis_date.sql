-- uses: fact_orders
SELECT max(order_purchase_timestamp) + INTERVAL 24 HOURS AS as_of FROM fact_orders
