-- uses: completed_sales, customer_summary
WITH earliest AS (
    SELECT DISTINCT ON (customer_unique_id)
        customer_unique_id, order_purchase_timestamp, order_id, order_item_id,
        state, is_late, freight_value
    FROM completed_sales JOIN stg_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
    ORDER BY ALL NULLS FIRST
)
SELECT
    earliest.state,
    count(*) AS customers,
    round(avg(100 * is_late::INT)::DECIMAL(28, 9), 1)::DOUBLE AS late_rate_pct,
    round(avg(freight_value)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_freight_first_order,
    round(avg(100 * (total_orders = 1)::INT)::DECIMAL(28, 9), 1)::DOUBLE AS churn_rate_pct
FROM earliest JOIN customer_summary USING (customer_unique_id)
WHERE earliest.state IS NOT NULL
GROUP BY ALL
HAVING customers >= 100
