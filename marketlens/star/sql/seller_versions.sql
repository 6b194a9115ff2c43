-- Every seller is looked up in every run; a version starts wherever what was found changes.
WITH latest AS (
    SELECT max(extracted_at) + INTERVAL 24 HOURS AS run_at FROM raw_seller_extracts
),
listings AS (
    SELECT
        seller_id,
        extracted_at AS run_at,
        lpad(seller_zip_code_prefix::VARCHAR, 5, '0') AS padded,
        {zip_code: padded, city: seller_city, state: seller_state} AS address
    FROM (FROM raw_seller_extracts UNION ALL SELECT *, (FROM latest) FROM raw_sellers)
    WHERE seller_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY seller_id, run_at
        ORDER BY padded NULLS FIRST, seller_city NULLS FIRST, seller_state NULLS FIRST
    )
),
runs AS (
    SELECT list(run_at) FROM (FROM latest UNION SELECT extracted_at FROM raw_seller_extracts)
),
changes AS (
    SELECT seller_id, run_at, address
    FROM (SELECT seller_id, unnest((FROM runs)) AS run_at FROM listings GROUP BY seller_id)
    LEFT JOIN listings USING (seller_id, run_at)
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY seller_id ORDER BY run_at)
)
SELECT
    seller_id,
    address.zip_code,
    address.city,
    address.state,
    run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY seller_id ORDER BY run_at) AS valid_to
FROM changes
QUALIFY address IS NOT NULL
