-- uses: completed_sales, categorised_products
WITH contents AS (
    SELECT order_id, category, count(*) OVER (PARTITION BY category) AS baskets
    FROM completed_sales JOIN categorised_products USING (product_id)
    GROUP BY order_id, category
)
SELECT
    one.category,
    other.category AS other_category,
    count(*) AS orders_both,
    orders_both / one.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM contents)) AS lift
FROM contents one JOIN contents other USING (order_id)
WHERE one.category <> other.category
GROUP BY one.category, one.baskets, other.category, other.baskets
