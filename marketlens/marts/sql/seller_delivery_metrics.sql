-- uses: seller_health_at_dates
SELECT
    seller_id, total_orders, delivered_orders, cancelled_orders, late_orders,
    COLUMNS('^(delivery|on_time)_rate_pct')::DOUBLE,
    recent_total_orders,
    COLUMNS('^recent_.*_rate_pct')::DOUBLE
FROM seller_health_at_dates
WHERE is_now
