-- uses: demand_and_supply, completed_sales
WITH service AS (
    SELECT
        state,
        round(avg(delivery_days)::DECIMAL(28, 9), 1)::DOUBLE AS avg_delivery_days,
        round(avg(freight_value)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_freight
    FROM completed_sales JOIN stg_customers USING (customer_id)
    WHERE delivery_days IS NOT NULL
    GROUP BY ALL
)
SELECT
    state,
    row_number() OVER (ORDER BY customer_per_seller DESC NULLS LAST, state)::INT AS position,
    position <= 15 AS in_top_15,
    customers, sellers, customer_per_seller, avg_delivery_days, avg_freight
FROM demand_and_supply LEFT JOIN service USING (state)
