-- uses: seller_versions, fact_orders
WITH moves AS (
    SELECT
        later.seller_id,
        later.valid_from AS moved_at,
        earlier.zip_code AS old_zip_code,
        later.zip_code AS new_zip_code
    FROM seller_versions earlier
    JOIN seller_versions later
        ON later.seller_id = earlier.seller_id AND later.valid_from = earlier.valid_to
    WHERE old_zip_code <> new_zip_code
),
deliveries AS (
    SELECT DISTINCT seller_id, order_id, order_purchase_timestamp AS bought, delivery_days, is_late
    FROM fact_orders
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
),
timed AS (
    SELECT
        *,
        bought >= moved_at - INTERVAL 90 DAYS AND bought < moved_at AS is_before,
        bought >= moved_at AND bought < moved_at + INTERVAL 90 DAYS AS is_after
    FROM moves LEFT JOIN deliveries USING (seller_id)
)
SELECT
    seller_id, moved_at, old_zip_code, new_zip_code,
    count(*) FILTER (is_before) AS orders_before,
    count(*) FILTER (is_after) AS orders_after,
    avg(delivery_days) FILTER (is_before) AS avg_days_before,
    avg(delivery_days) FILTER (is_after) AS avg_days_after,
    avg(100 * is_late::INT) FILTER (is_before) AS late_pct_before,
    avg(100 * is_late::INT) FILTER (is_after) AS late_pct_after
FROM timed
GROUP BY ALL
