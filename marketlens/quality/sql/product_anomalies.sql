WITH sized AS (SELECT product_id, COLUMNS('_g$|_cm$') FROM raw_products)
SELECT 'weightless_products' AS check_name, * FROM sized WHERE coalesce(product_weight_g, 0) = 0
UNION ALL
SELECT 'zero_dimension_products', *
FROM sized
WHERE 0 IN (product_length_cm, product_height_cm, product_width_cm)
