-- uses: seller_health
SELECT
    coalesce(health.health_tier, '(all)') AS health_tier,
    coalesce(health.trend_status, '(all)') AS trend_status,
    count(*) AS sellers,
    round((100 * sellers / (SELECT count(*) FROM seller_health))::DECIMAL(28, 9), 2)::DOUBLE
        AS share_pct,
    round(avg(health_score)::DECIMAL(28, 9), 1)::DOUBLE AS avg_score,
    round(avg(total_orders)::DECIMAL(28, 9), 1)::DOUBLE AS avg_orders
FROM seller_health health
GROUP BY CUBE (health.health_tier, health.trend_status)
HAVING sellers > 0
