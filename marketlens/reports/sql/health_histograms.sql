-- uses: seller_health
WITH scores AS (SELECT health_score::DECIMAL(12, 1) AS score FROM seller_health),
spans AS (
    SELECT 'fixed' AS binning, 0 AS low, 100 AS high FROM scores
    UNION
    SELECT
        'observed',
        min(score) - if(min(score) = max(score), 0.5, 0),
        max(score) + if(min(score) = max(score), 0.5, 0)
    FROM scores
    HAVING count(*) > 0
),
bins AS (
    SELECT
        binning,
        bin::INT AS bin,
        low + (high - low) * 0.05 * bin AS bottom,
        bottom + (high - low) * 0.05 AS top
    FROM (SELECT *, unnest(range(20)) AS bin FROM spans)
)
SELECT
    binning,
    bin,
    CASE binning WHEN 'fixed' THEN bottom::INT || '-' || top::INT END AS label,
    bottom::DOUBLE AS lower_edge,
    top::DOUBLE AS upper_edge,
    (SELECT count(*) FROM scores WHERE (score >= bottom OR bin = 0) AND (score < top OR bin = 19))
        AS sellers
FROM bins
