-- uses: rfm_segments
WITH winback AS (
    SELECT
        count(*) FILTER (rfm_segment IN ('at_risk', 'lost')) AS persons,
        avg(100 * (rfm_segment IN ('at_risk', 'lost'))::INT) AS pct
    FROM rfm_segments
)
SELECT
    rfm_segment,
    row_number() OVER (ORDER BY avg(rfm_score::DECIMAL(3, 2)) DESC, rfm_segment)::INT AS position,
    count(*) AS customers,
    count(campaign_type) AS actionable,
    round(avg(monetary)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_spend,
    round(avg(recency_days))::BIGINT AS avg_recency_days,
    round(avg(rfm_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_rfm_score,
    (SELECT persons FROM winback) AS winback_customers,
    (SELECT round(pct::DECIMAL(28, 9), 1)::DOUBLE FROM winback) AS winback_pct
FROM rfm_segments
GROUP BY rfm_segment
