-- Every value of every model as text, with the model and column that it stands in.
-- uses: stg_customers, stg_sellers, stg_geolocation, stg_orders, stg_order_items
-- uses: stg_order_payments, stg_order_reviews, stg_products, seller_snapshot, dim_customers
-- uses: dim_products, dim_sellers, dim_sellers_history, fact_orders, fact_reviews
-- uses: customer_summary, rfm_segments, cohort_retention, seller_health, seller_alerts
SELECT 'stg_customers' AS model, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_geolocation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'seller_snapshot', * FROM (SELECT COLUMNS(*)::VARCHAR FROM seller_snapshot)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_sellers_history', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_sellers_history)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'customer_summary', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_summary)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'rfm_segments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM rfm_segments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'cohort_retention', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cohort_retention)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'seller_health', * FROM (SELECT COLUMNS(*)::VARCHAR FROM seller_health)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'seller_alerts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM seller_alerts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
