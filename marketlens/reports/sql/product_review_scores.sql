-- uses: fact_orders, stg_order_reviews
WITH credited AS (
    SELECT DISTINCT product_id, review.*
    FROM fact_orders JOIN stg_order_reviews review USING (order_id)
    WHERE review_creation_date::DATE >= order_purchase_timestamp::DATE
)
SELECT
    product_id,
    count(*) AS reviews,
    round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_review_score,
    round(avg(100 * (review_score < 3)::INT)::DECIMAL(28, 9), 1)::DOUBLE AS negative_pct
FROM credited
WHERE product_id IS NOT NULL AND review_score IS NOT NULL
GROUP BY product_id
