-- uses: seller_health
SELECT
    *,
    excellent + good + at_risk + critical AS total_sellers,
    round((100 * (at_risk + critical) / total_sellers)::DECIMAL(28, 9), 1)::DOUBLE AS critical_pct
FROM (
    PIVOT seller_health
    ON health_tier IN ('excellent', 'good', 'at_risk', 'critical')
    USING count(*)
    GROUP BY state
)
WHERE state IS NOT NULL
