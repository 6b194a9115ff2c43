-- Rows per table and set of gate rules that they break. Each row is taken as a JSON object.
-- uses: allowed_values, readable_times
WITH tables (table_name, required, unique_column) AS (
    VALUES
        ('raw_orders', '_id|status|purchase|estimated', 'order_id'),
        ('raw_order_payments', '_id|type|value', NULL),
        ('raw_order_reviews', '_id|score', NULL),
        ('raw_order_items', 'order_id|product_id|seller_id|price|freight', NULL),
        ('raw_customers', 'customer_id|zip|state', 'customer_id'),
        ('raw_sellers', '_id|state', 'seller_id'),
        ('raw_products', '_id', 'product_id')
),
ranges (column_name, low, high) AS (
    VALUES
        ('payment_value', 0, 15000),
        ('payment_installments', 0, 24),
        ('price', 0.01, 7000),
        ('freight_value', 0, 500),
        ('product_weight_g', 1, 40000)
),
given AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, content ->> unique_column AS key_value
    FROM (
        SELECT 'raw_orders' AS table_name, to_json(t) AS content FROM raw_orders t
        UNION ALL SELECT 'raw_order_payments', to_json(t) FROM raw_order_payments t
        UNION ALL SELECT 'raw_order_reviews', to_json(t) FROM raw_order_reviews t
        UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
        UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
        UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
        UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    )
    JOIN tables USING (table_name)
),
cells AS (
    SELECT
        row_id, column_name, required,
        if(regexp_matches(column_name, 'purchase|estimated'), utc::VARCHAR, value) AS cell
    FROM (
        SELECT *, content ->> column_name AS value
        FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM given)
    )
    LEFT JOIN readable_times ON text = value
),
breaches AS (
    SELECT row_id, 'not_null:' || column_name AS rule_name
    FROM cells
    WHERE cell IS NULL AND regexp_matches(column_name, required)
    UNION ALL
    SELECT row_id, 'in_set:' || column_name
    FROM cells JOIN allowed_values USING (column_name)
    WHERE cell NOT IN allowed
    UNION ALL
    SELECT row_id, 'between:' || column_name
    FROM cells JOIN ranges USING (column_name)
    WHERE try_cast(cell AS DECIMAL(30, 2)) NOT BETWEEN low AND high
    UNION ALL
    SELECT row_id, 'unique:' || unique_column
    FROM given
    WHERE key_value IS NOT NULL
    WINDOW sharing AS (PARTITION BY table_name, key_value)
    QUALIFY count(DISTINCT content) OVER sharing > 1 OR row_id > min(row_id) OVER sharing
)
SELECT table_name, coalesce(listed, 'none') AS broken_rules, count(*) AS row_count
FROM given
LEFT JOIN (
    SELECT row_id, string_agg(rule_name, ',' ORDER BY rule_name) AS listed
    FROM breaches
    GROUP BY row_id
) USING (row_id)
GROUP BY ALL
