-- uses: stg_order_reviews, stg_orders
SELECT
    review_id, order_id, customer_id, review_score,
    if(review_score >= 4, 'positive', if(review_score = 3, 'neutral', 'negative')) AS sentiment,
    stg_order_reviews.* EXCLUDE (review_id, order_id, review_score)
FROM stg_order_reviews LEFT JOIN stg_orders USING (order_id)
