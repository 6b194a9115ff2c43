-- uses: completed_sales, categorised_products
SELECT
    category,
    count(*) AS items,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS freight_per_kg,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS base_freight,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (
    SELECT category, product_weight_g / 1000 AS x, freight_value::DOUBLE AS y
    FROM completed_sales JOIN categorised_products USING (product_id)
)
WHERE x > 0 AND y IS NOT NULL
GROUP BY ALL
