-- uses: completed_sales, dim_products, stg_customers
WITH placed AS (
    SELECT
        coalesce(strftime(order_purchase_timestamp, '%Y-%m'), '(unknown)') AS in_month,
        coalesce(product_category_name_english, '(unknown)') AS in_category,
        coalesce(state, '(unknown)') AS in_state,
        order_id, is_late, price, freight_value
    FROM completed_sales
    LEFT JOIN dim_products USING (product_id)
    LEFT JOIN stg_customers USING (customer_id)
)
SELECT
    coalesce(in_month, '(all)') AS month,
    coalesce(in_category, '(all)') AS category,
    coalesce(in_state, '(all)') AS state,
    count(*) AS items,
    count(DISTINCT order_id) AS orders,
    count(*) FILTER (is_late) AS late_items,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS freight
FROM placed
GROUP BY CUBE (in_month, in_category, in_state)
HAVING items > 0
