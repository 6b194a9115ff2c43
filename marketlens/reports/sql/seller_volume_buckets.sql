-- uses: fact_orders
WITH buckets (sales_bucket, bucket_number, fewest) AS (
    VALUES ('1 (one-and-done)', 1, 1), ('2–5', 2, 2), ('6–20', 3, 6), ('21+', 4, 21)
),
volumes AS (
    SELECT count(DISTINCT order_id) AS volume
    FROM fact_orders
    WHERE order_status = 'delivered' AND seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT
    sales_bucket,
    bucket_number,
    count(*) AS seller_count,
    round((100 * seller_count / sum(seller_count) OVER ())::DECIMAL(28, 9), 1)::DOUBLE AS pct
FROM volumes ASOF JOIN buckets ON volume >= fewest
GROUP BY sales_bucket, bucket_number
