-- uses: reviewed_sales
SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS month,
    count(DISTINCT order_id) AS orders,
    round(sum(price))::DECIMAL(18, 2) AS revenue,
    round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_review
FROM reviewed_sales
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
