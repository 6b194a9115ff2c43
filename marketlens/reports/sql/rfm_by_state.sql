-- uses: rfm_segments, stg_customers
SELECT
    state,
    rfm_segment,
    count(*) AS customers,
    (sum(customers) OVER in_state)::BIGINT AS state_total,
    round(100 * customers / state_total)::BIGINT AS share_pct,
    round(
        (100 * sum(customers * (rfm_segment IN ('at_risk', 'lost'))::INT) OVER in_state
            / state_total)::DECIMAL(28, 9),
        1
    )::DOUBLE AS at_risk_pct,
    4 >= row_number() OVER (in_state ORDER BY list_position(
        ['champions', 'loyal_customers', 'promising', 'potential_loyalists', 'at_risk', 'lost'],
        rfm_segment
    )) AS shown
FROM rfm_segments JOIN stg_customers USING (customer_unique_id)
WHERE state IS NOT NULL
GROUP BY state, rfm_segment
WINDOW in_state AS (PARTITION BY state)
