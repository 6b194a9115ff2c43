-- uses: completed_sales, categorised_products
SELECT
    category,
    row_number() OVER (ORDER BY round(sum(price)) DESC NULLS LAST, category)::INT AS position,
    count(DISTINCT order_id) AS order_count,
    round(sum(price))::DECIMAL(18, 2) AS total_revenue
FROM completed_sales JOIN categorised_products USING (product_id)
GROUP BY category
