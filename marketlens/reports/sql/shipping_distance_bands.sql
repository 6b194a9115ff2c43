-- uses: completed_sales, dim_customers, dim_sellers_history
WITH shipments AS (
    SELECT
        freight_value, delivery_days, is_late,
        CASE WHEN abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
            AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
        THEN 6371 * acos(greatest(-1, least(1,
            sin(radians(a.latitude)) * sin(radians(b.latitude))
                + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * cos(radians(a.longitude - b.longitude))
        ))) END AS km
    FROM completed_sales sale
    LEFT JOIN dim_customers b USING (customer_id)
    LEFT JOIN dim_sellers_history a
        ON a.seller_id = sale.seller_id
        AND order_purchase_timestamp >= valid_from
        AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
)
SELECT
    CASE
        WHEN km IS NULL THEN 'unknown'
        WHEN km < 100 THEN '0-100'
        WHEN km < 500 THEN '100-500'
        WHEN km < 1000 THEN '500-1000'
        ELSE '1000+'
    END AS band,
    count(*) AS items,
    avg(freight_value) AS avg_freight,
    avg(delivery_days) AS avg_delivery_days,
    avg(100 * is_late::INT) AS late_pct
FROM shipments
GROUP BY ALL
