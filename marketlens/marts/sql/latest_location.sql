-- uses: delivered_orders, zip_centroids
SELECT DISTINCT ON (customer_unique_id)
    customer_unique_id, zip_code, city, state, latitude, longitude
FROM delivered_orders LEFT JOIN zip_centroids USING (zip_code)
ORDER BY order_purchase_timestamp DESC, order_id
