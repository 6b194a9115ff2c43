-- uses: reviewed_sales
SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS month,
    count(DISTINCT seller_id) AS active_sellers,
    round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_review_score,
    round(avg(100 * is_late::INT)::DECIMAL(28, 9), 1)::DOUBLE AS late_delivery_pct
FROM reviewed_sales
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
