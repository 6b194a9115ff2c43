SELECT check_name, lpad(prefix::VARCHAR, greatest(5, length(prefix::VARCHAR))::INT, '0') AS zip_code
FROM (
    SELECT 'customer_zips_without_geo' AS check_name, customer_zip_code_prefix AS prefix
    FROM raw_customers
    UNION
    SELECT 'seller_zips_without_geo', seller_zip_code_prefix FROM raw_sellers
)
ANTI JOIN raw_geolocation ON prefix = geolocation_zip_code_prefix
WHERE prefix IS NOT NULL
