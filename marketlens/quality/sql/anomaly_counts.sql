-- The number of findings of each check that has any.
-- uses: payment_anomalies, payment_reconciliation, order_anomalies, review_anomalies
-- uses: product_anomalies, seller_customer_anomalies, zips_without_coordinates
SELECT check_name, count(*) AS anomaly_count
FROM (
    SELECT check_name FROM payment_anomalies
    UNION ALL SELECT check_name FROM payment_reconciliation
    UNION ALL SELECT check_name FROM order_anomalies
    UNION ALL SELECT check_name FROM review_anomalies
    UNION ALL SELECT check_name FROM product_anomalies
    UNION ALL SELECT check_name FROM seller_customer_anomalies
    UNION ALL SELECT check_name FROM zips_without_coordinates
)
WHERE check_name <> 'surplus_customer_ids'
GROUP BY ALL
UNION ALL
SELECT 'surplus_customer_ids', count(DISTINCT customer_id) - count(DISTINCT customer_unique_id) AS n
FROM raw_customers
HAVING n <> 0
