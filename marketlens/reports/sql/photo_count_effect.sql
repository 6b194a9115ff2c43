-- uses: completed_sales, categorised_products
SELECT
    category,
    photos,
    count(DISTINCT product_id) AS products,
    count(DISTINCT product_id) FILTER (order_id IS NOT NULL) AS products_sold,
    count(order_id) AS items,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
    items / products AS items_per_product
FROM (SELECT DISTINCT product_id, category, product_photos_qty AS photos FROM categorised_products)
LEFT JOIN completed_sales USING (product_id)
WHERE product_id IS NOT NULL AND photos IS NOT NULL
GROUP BY category, photos
