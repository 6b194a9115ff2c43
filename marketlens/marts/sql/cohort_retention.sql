-- uses: delivered_orders
WITH visits AS (
    SELECT
        customer_unique_id AS person,
        date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
        min(order_month) OVER (PARTITION BY person) AS cohort_month
    FROM delivered_orders
)
SELECT DISTINCT
    cohort_month,
    date_diff('month', cohort_month, order_month) AS months_since_first,
    order_month,
    count(DISTINCT person) OVER (PARTITION BY cohort_month) AS cohort_size,
    count(DISTINCT person) OVER (PARTITION BY cohort_month, order_month) AS customers_retained,
    round((100 * customers_retained / cohort_size)::DECIMAL(28, 9), 2)::DOUBLE AS retention_rate_pct
FROM visits
