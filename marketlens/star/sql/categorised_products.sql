-- uses: dim_products
SELECT * RENAME (product_category_name_english AS category)
FROM dim_products
WHERE product_category_name_english IS NOT NULL
