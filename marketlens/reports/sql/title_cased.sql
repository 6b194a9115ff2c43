-- Every city and category name with each letter that follows a non-letter in upper case.
-- uses: categorised_products
SELECT
    text,
    coalesce(array_to_string([
        CASE
            WHEN NOT regexp_matches(text[place], '\pL') THEN text[place]
            WHEN place > 1 AND regexp_matches(text[place - 1], '\pL') THEN lower(text[place])
            ELSE upper(text[place])
        END
        FOR place IN generate_series(1, length(text))
    ], ''), '') AS titled
FROM (
    SELECT category AS text FROM categorised_products
    UNION SELECT customer_city FROM raw_customers
    UNION SELECT seller_city FROM raw_sellers
)
