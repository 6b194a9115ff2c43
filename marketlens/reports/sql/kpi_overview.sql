-- uses: reviewed_sales, repeat_purchase_rate
SELECT
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    round(sum(price))::DECIMAL(18, 2) AS total_revenue,
    round(avg(price)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_order_value,
    round(avg(100 * is_late::INT)::DECIMAL(28, 9), 1)::DOUBLE AS late_pct,
    round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_review_score,
    (SELECT repeat_pct FROM repeat_purchase_rate) AS repeat_pct
FROM reviewed_sales JOIN stg_customers USING (customer_id)
