-- Every seller scored from scratch at the analysis date (is_now) and after every trading month.
-- uses: fact_orders, fact_reviews, analysis_date
WITH dates AS (
    SELECT true AS is_now, as_of FROM analysis_date
    UNION
    SELECT false, date_trunc('month', order_purchase_timestamp) + INTERVAL 1 MONTH FROM fact_orders
),
sold AS (
    SELECT DISTINCT
        {is_now: is_now, as_of: as_of, seller_id: seller_id} AS reading,
        order_id, order_status, is_late, order_purchase_timestamp AS purchased,
        (order_status = 'delivered') IS TRUE AS arrived,
        date_sub('day', purchased, as_of) <= 90 AS recent
    FROM fact_orders JOIN dates ON is_now OR order_purchase_timestamp < as_of
    WHERE seller_id IS NOT NULL
),
delivery AS (
    SELECT
        reading,
        count(*) AS total_orders,
        count(*) FILTER (arrived) AS delivered_orders,
        count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS cancelled_orders,
        count(*) FILTER (arrived AND is_late) AS late_orders,
        nullif(count(*) FILTER (recent), 0) AS recent_total_orders,
        avg(100 * arrived::INT) AS delivery_rate_pct,
        avg(100 - 100 * is_late::INT) FILTER (arrived) AS on_time_rate_pct,
        avg(100 * arrived::INT) FILTER (recent) AS recent_delivery_rate_pct,
        avg(100 - 100 * is_late::INT) FILTER (arrived AND recent) AS recent_on_time_rate_pct
    FROM sold
    GROUP BY reading
),
opinion AS (
    SELECT
        reading,
        count(*) AS scores,
        count(*) FILTER (recent) AS recent_scores,
        avg(review_score) AS avg_review_score,
        avg(review_score) FILTER (recent) AS recent_avg_review_score
    FROM (
        SELECT DISTINCT reading, order_id, purchased, recent, review_score
        FROM sold JOIN fact_reviews USING (order_id)
        WHERE review_creation_date::DATE >= purchased::DATE AND review_score IS NOT NULL
    )
    GROUP BY reading
),
rounded AS (
    SELECT
        unnest(reading),
        COLUMNS('orders$|scores$'),
        round(COLUMNS('_pct$')::DECIMAL(28, 9), 1),
        round(COLUMNS('review_score$')::DECIMAL(28, 9), 2)
    FROM delivery LEFT JOIN opinion USING (reading)
)
SELECT
    *,
    round(
        8 * coalesce(avg_review_score, 3)
            + 0.35 * coalesce(on_time_rate_pct, 0)
            + 0.25 * coalesce(delivery_rate_pct, 0),
        1
    ) AS health_score,
    round(
        8 * coalesce(recent_avg_review_score, 3)
            + 0.35 * coalesce(recent_on_time_rate_pct, 0)
            + 0.25 * coalesce(recent_delivery_rate_pct, 0),
        1
    ) AS recent_health_score,
    recent_health_score - health_score AS score_delta,
    ['critical', 'at_risk', 'good', 'excellent'][
        1 + len([border FOR border IN [40, 60, 80] IF health_score >= border])
    ] AS health_tier,
    if(recent_total_orders IS NULL, 'inactive', if(score_delta < -10, 'declining', 'stable'))
        AS trend_status
FROM rounded
