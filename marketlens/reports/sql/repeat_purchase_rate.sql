-- uses: customer_summary
SELECT
    count(*) AS customers,
    count(*) FILTER (total_orders > 1) AS repeat_customers,
    round(avg(100 * (total_orders > 1)::INT)::DECIMAL(28, 9), 1)::DOUBLE AS repeat_pct
FROM customer_summary
