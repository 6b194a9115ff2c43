-- uses: rfm_at_dates
SELECT
    from_segment,
    to_segment,
    count(*) AS customers,
    round(
        (100 * customers / sum(customers) OVER (PARTITION BY from_segment))::DECIMAL(28, 9), 1
    )::DOUBLE AS share_pct
FROM (
    SELECT
        coalesce(max(rfm_segment) FILTER (days_back = 180), 'none') AS from_segment,
        max(rfm_segment) FILTER (days_back = 0) AS to_segment
    FROM rfm_at_dates
    GROUP BY customer_unique_id
)
GROUP BY from_segment, to_segment
