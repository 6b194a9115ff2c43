-- uses: customer_summary
SELECT
    state,
    count(*) AS customers,
    count(*) FILTER (customer_segment = 'new') AS new,
    count(*) FILTER (customer_segment = 'active') AS active,
    count(*) FILTER (customer_segment = 'at_risk') AS at_risk,
    count(*) FILTER (customer_segment = 'churned') AS churned,
    count(*) FILTER (total_orders > 1) AS repeat_customers,
    round((100 * repeat_customers / customers)::DECIMAL(28, 9), 1)::DOUBLE AS repeat_pct
FROM customer_summary
WHERE state IS NOT NULL
GROUP BY state
