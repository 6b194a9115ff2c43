-- uses: seller_health
SELECT
    seller_id,
    row_number() OVER (ORDER BY score_delta, seller_id)::INT AS position,
    health_score, recent_health_score, score_delta, total_orders
FROM seller_health
WHERE trend_status = 'declining'
QUALIFY position <= 10
