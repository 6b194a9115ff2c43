-- uses: stg_sellers, zip_centroids
SELECT *
FROM stg_sellers LEFT JOIN zip_centroids USING (zip_code)
WHERE seller_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY seller_id ORDER BY zip_code NULLS FIRST, city NULLS FIRST, state NULLS FIRST
)
