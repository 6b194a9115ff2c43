-- uses: typed_reviews, stg_orders
SELECT 'null_review_scores' AS check_name, order_id, review_id, NULL::BIGINT AS distinct_reviews
FROM typed_reviews
WHERE review_score IS NULL
UNION ALL
SELECT 'review_before_purchase', order_id, review_id, NULL
FROM typed_reviews JOIN stg_orders USING (order_id)
WHERE review_creation_date < order_purchase_timestamp
UNION ALL
SELECT 'multi_review_orders', order_id, NULL, count(DISTINCT review_id) AS reviews
FROM typed_reviews
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING reviews > 1
