-- uses: delivered_orders, latest_location, fact_reviews, analysis_date
WITH satisfaction AS (
    SELECT customer_unique_id, round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS score
    FROM fact_reviews JOIN stg_customers USING (customer_id)
    GROUP BY ALL
),
persons AS (
    SELECT
        customer_unique_id,
        count(*) AS total_orders,
        min(order_purchase_timestamp) AS first_order_date,
        max(order_purchase_timestamp) AS last_order_date,
        date_sub('day', last_order_date, (FROM analysis_date)) AS days_since_last_order,
        coalesce(sum(total_payment_value), 0)::DECIMAL(18, 2) AS total_spend,
        round((total_spend / total_orders)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_order_value,
        any_value(score) AS avg_review_score,
        count(*) FILTER (is_late) AS late_orders,
        round((100 * late_orders / total_orders)::DECIMAL(28, 9), 1)::DOUBLE AS pct_late_orders
    FROM delivered_orders LEFT JOIN satisfaction USING (customer_unique_id)
    GROUP BY customer_unique_id
)
SELECT
    customer_unique_id, state, city, latitude, longitude,
    persons.* EXCLUDE (customer_unique_id),
    CASE
        WHEN days_since_last_order <= 90 AND total_orders = 1 THEN 'new'
        WHEN days_since_last_order <= 180 THEN 'active'
        WHEN days_since_last_order <= 365 THEN 'at_risk'
        ELSE 'churned'
    END AS customer_segment
FROM persons JOIN latest_location USING (customer_unique_id)
