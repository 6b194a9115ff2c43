-- uses: seller_health_at_dates, dim_sellers
WITH reasons (precedence, trend, tier, reason) AS (
    VALUES
        (1, 'inactive', '%', 'No orders in past 90 days — possible churn'),
        (2, 'declining', 'critical', 'Critical score and dropping — immediate outreach required'),
        (3, 'declining', 'at_risk', 'At-risk score and worsening — schedule check-in'),
        (4, '%', 'critical', 'Critical score — performance review needed'),
        (5, '%', 'at_risk', 'At-risk score — monitor closely')
)
SELECT
    seller_id, state, city, total_orders, delivered_orders, cancelled_orders, late_orders,
    COLUMNS('^(delivery|on_time)_rate_pct')::DOUBLE,
    coalesce(avg_review_score, 3)::DOUBLE AS avg_review_score,
    health_score::DOUBLE AS health_score,
    health_tier,
    recent_total_orders,
    COLUMNS('recent_health_score|score_delta')::DOUBLE,
    trend_status,
    (
        SELECT arg_min(reason, precedence)
        FROM reasons
        WHERE trend_status LIKE trend AND health_tier LIKE tier
    ) AS intervention_reason
FROM seller_health_at_dates LEFT JOIN dim_sellers USING (seller_id)
WHERE is_now
