-- uses: delivered_orders, stg_order_reviews
WITH durations AS (
    SELECT order_id, max(delivery_days) AS taken
    FROM fact_orders
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT
    state,
    count(*) AS reviews,
    CASE WHEN count(DISTINCT taken) > 1 AND count(DISTINCT review_score) > 1
        THEN corr(taken, review_score)
    END AS correlation,
    avg(review_score) FILTER (is_late) AS avg_score_late,
    avg(review_score) FILTER (NOT is_late) AS avg_score_on_time
FROM delivered_orders
JOIN durations USING (order_id)
JOIN stg_order_reviews USING (order_id)
WHERE state IS NOT NULL
    AND taken IS NOT NULL
    AND review_score IS NOT NULL
    AND review_creation_date::DATE >= order_purchase_timestamp::DATE
GROUP BY ALL
