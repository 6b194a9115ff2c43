-- The assertions on the staging views, the star schema and the marts. Holds for models with rows.
-- uses: model_cells, allowed_values
WITH models (model, required, optional, unique_column) AS (
    VALUES
        ('stg_customers', '.', '^$', 'customer_id'),
        ('stg_sellers', '.', '^$', 'seller_id'),
        ('stg_geolocation', '.', '^$', NULL),
        ('stg_orders', '_id|status|purchase|estimated', '^$', 'order_id'),
        ('stg_order_items', '.', '^$', NULL),
        ('stg_order_payments', '.', '^$', NULL),
        ('stg_order_reviews', '_id|score|creation', '^$', NULL),
        ('stg_products', '_id', '^$', 'product_id'),
        ('dim_customers', '.', 'itude', 'customer_id'),
        ('dim_products', '_id', '^$', 'product_id'),
        ('dim_sellers', '.', 'itude', 'seller_id'),
        ('dim_sellers_history', '.', 'itude|valid_to', 'scd_id'),
        ('fact_orders', '.', 'approved|delivered|payment|installments|days', 'order_item_sk'),
        ('fact_reviews', '_id|score|sentiment|creation', 'customer_id', NULL),
        ('customer_summary', '.', 'itude|spend|avg|late', 'customer_unique_id'),
        ('rfm_segments', '.', 'campaign_type', 'customer_unique_id'),
        ('cohort_retention', '.', '^$', NULL),
        ('seller_health', '.', 'rate_pct|recent|reason', 'seller_id')
),
ranges (column_name, low, high) AS (
    VALUES
        ('price', 0, 'infinity'::DOUBLE),
        ('freight_value', 0, 'infinity'),
        ('payment_value', 0, 'infinity'),
        ('latitude', -90, 90),
        ('longitude', -180, 180),
        ('health_score', 0, 100)
),
links (model, column_name, parent) AS (
    VALUES
        ('stg_orders', 'customer_id', 'stg_customers'),
        ('fact_orders', 'customer_id', 'dim_customers'),
        ('fact_orders', 'product_id', 'dim_products'),
        ('fact_orders', 'seller_id', 'dim_sellers')
),
combinations (model, column_name, sharing) AS (
    SELECT 'stg_order_items', 'order_id,order_item_id', count(*)
    FROM stg_order_items GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'stg_order_payments', 'order_id,payment_sequential', count(*)
    FROM stg_order_payments GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'stg_order_reviews', 'review_id,order_id', count(*)
    FROM stg_order_reviews GROUP BY review_id, order_id
    UNION ALL
    SELECT 'fact_reviews', 'review_id,order_id', count(*)
    FROM fact_reviews GROUP BY review_id, order_id
),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY model, column_name, value) AS sharing
    FROM model_cells JOIN models USING (model)
),
counted (model, check_name, column_name, unexpected) AS (
    SELECT model, 'not_null', column_name, count(*) - count(value)
    FROM cells
    WHERE regexp_matches(column_name, required) AND NOT regexp_matches(column_name, optional)
    GROUP BY ALL
    UNION ALL
    SELECT model, 'unique', column_name, count(*) FILTER (sharing > 1)
    FROM cells
    WHERE column_name = unique_column
    GROUP BY ALL
    UNION ALL
    SELECT model, 'unique_combination', column_name, sum(if(sharing > 1, sharing, 0))::BIGINT
    FROM combinations
    GROUP BY ALL
    UNION ALL
    SELECT model, 'in_set', column_name, count(*) FILTER (value NOT IN allowed)
    FROM cells JOIN allowed_values USING (column_name)
    GROUP BY ALL
    UNION ALL
    SELECT model, 'between', column_name, count(*) FILTER (value::DOUBLE NOT BETWEEN low AND high)
    FROM cells JOIN ranges USING (column_name)
    WHERE model <> 'customer_summary'
    GROUP BY ALL
    UNION ALL
    SELECT model, 'relationship', column_name, count(value) FILTER (NOT EXISTS (
        FROM model_cells known
        WHERE known.model = parent
            AND known.column_name = cells.column_name
            AND known.value = cells.value
    ))
    FROM cells JOIN links USING (model, column_name)
    GROUP BY model, column_name
)
SELECT *, unexpected = 0 AS success FROM counted
