-- uses: seller_health_at_dates
SELECT
    as_of::DATE AS as_of,
    seller_id, total_orders, recent_total_orders,
    COLUMNS('health_score$')::DOUBLE,
    health_tier, trend_status
FROM seller_health_at_dates
WHERE NOT is_now
