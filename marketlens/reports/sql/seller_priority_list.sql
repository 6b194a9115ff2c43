-- uses: seller_health
SELECT
    seller_id,
    row_number() OVER (
        ORDER BY trend_status <> 'declining', trend_status <> 'inactive', health_score, seller_id
    ) AS position,
    zip_code, state, city, total_orders, avg_review_score, on_time_rate_pct,
    COLUMNS('health_|score_delta|trend_status|intervention_reason')
FROM seller_health JOIN (SELECT seller_id, zip_code FROM dim_sellers) USING (seller_id)
