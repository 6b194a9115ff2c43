-- uses: stg_products
SELECT * EXCLUDE (product_name_length, product_description_length) FROM stg_products
