-- uses: seller_health_at_dates
SELECT
    seller_id,
    scores,
    avg_review_score::DOUBLE AS avg_review_score,
    recent_scores,
    recent_avg_review_score::DOUBLE AS recent_avg_review_score
FROM seller_health_at_dates
WHERE is_now AND scores IS NOT NULL
