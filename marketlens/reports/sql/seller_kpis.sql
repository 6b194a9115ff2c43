-- uses: seller_health
SELECT
    count(*) AS total_sellers,
    round(avg(health_score)::DECIMAL(28, 9), 1)::DOUBLE AS avg_health_score,
    count(intervention_reason) FILTER (seller_id IN (SELECT seller_id FROM dim_sellers))
        AS need_intervention,
    count(*) FILTER (trend_status <> 'stable') AS unstable_sellers,
    round(avg(100 * (trend_status <> 'stable')::INT)::DECIMAL(28, 9), 1)::DOUBLE AS unstable_pct
FROM seller_health
