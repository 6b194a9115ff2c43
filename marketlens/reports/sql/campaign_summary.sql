-- uses: rfm_segments
SELECT
    campaign_type,
    row_number() OVER (ORDER BY count(*) DESC, campaign_type)::INT AS position,
    count(*) AS customers,
    round(avg(monetary)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_spend
FROM rfm_segments
GROUP BY campaign_type
