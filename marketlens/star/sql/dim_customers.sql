-- uses: stg_customers, zip_centroids
SELECT * FROM stg_customers LEFT JOIN zip_centroids USING (zip_code)
