-- uses: demand_and_supply, reviewed_sales, seller_health, customer_summary
WITH service AS (
    SELECT
        state,
        count(DISTINCT order_id) AS timed_orders,
        round(avg(delivery_days)::DECIMAL(28, 9), 1)::DOUBLE AS avg_delivery_days,
        round(avg(freight_value)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_freight,
        round(avg(100 * is_late::INT)::DECIMAL(28, 9), 1)::DOUBLE AS late_pct,
        round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_review_score
    FROM reviewed_sales JOIN stg_customers USING (customer_id)
    WHERE delivery_days IS NOT NULL
    GROUP BY ALL
)
SELECT
    state,
    coalesce(state_name, state) AS state_name,
    coalesce(centre_lat, 0) AS lat,
    coalesce(centre_lng, 0) AS lng,
    macro_region AS region,
    customers, sellers, customer_per_seller,
    coalesce(timed_orders, 0) AS orders,
    service.* EXCLUDE (state, timed_orders),
    (
        SELECT round(avg(health_score)::DECIMAL(28, 9), 1)::DOUBLE
        FROM seller_health
        WHERE state = market.state
    ) AS avg_health_score,
    (
        SELECT round(avg(100 * (total_orders = 1)::INT)::DECIMAL(28, 9), 1)::DOUBLE
        FROM customer_summary
        WHERE state = market.state
    ) AS churn_rate_pct
FROM demand_and_supply market
LEFT JOIN service USING (state)
LEFT JOIN state_lookup ON state_code = market.state
