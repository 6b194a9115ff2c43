-- uses: fact_reviews, fact_orders, categorised_products
SELECT
    category,
    count(*) AS reviews,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative,
    round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_review_score,
    median(epoch(review_answer_timestamp - review_creation_date) / 3600) AS median_response_hours
FROM (SELECT DISTINCT * FROM fact_reviews)
JOIN (
    SELECT DISTINCT order_id, category FROM fact_orders JOIN categorised_products USING (product_id)
) USING (order_id)
GROUP BY ALL
