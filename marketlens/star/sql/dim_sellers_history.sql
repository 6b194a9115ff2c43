-- uses: seller_snapshot, zip_centroids
SELECT * EXCLUDE (valid_from, valid_to), valid_from, valid_to, valid_to IS NULL AS is_active
FROM seller_snapshot LEFT JOIN zip_centroids USING (zip_code)
