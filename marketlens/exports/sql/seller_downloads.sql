-- uses: seller_priority_list, title_cased
WITH with_reason AS (FROM seller_priority_list WHERE intervention_reason IS NOT NULL),
selections AS (
    SELECT 'intervention' AS download, * FROM with_reason
    UNION ALL
    SELECT 'state', * FROM seller_priority_list WHERE state = 'SP'
    UNION ALL
    SELECT 'declining', *
    FROM with_reason
    WHERE trend_status = 'declining' AND health_tier = 'at_risk' AND health_score BETWEEN 45 AND 60
)
SELECT
    download,
    seller_id[:12] || '…' AS seller_id,
    coalesce(zip_code, '—') AS zip_code,
    nullif(state, '') AS state,
    coalesce(nullif(titled, ''), '—') AS city,
    total_orders,
    avg_review_score AS avg_review,
    on_time_rate_pct AS on_time_pct,
    health_score,
    health_tier,
    recent_health_score AS recent_score,
    score_delta,
    trend_status,
    intervention_reason AS reason
FROM selections LEFT JOIN title_cased ON text = selections.city
