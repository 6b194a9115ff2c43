-- uses: underserved_states
WITH complete AS (
    SELECT customer_per_seller AS x, avg_freight::DOUBLE AS avg_freight, avg_delivery_days
    FROM underserved_states JOIN state_lookup ON state = state_code
    WHERE customer_per_seller + avg_freight + avg_delivery_days IS NOT NULL
)
SELECT
    measure,
    count(x) AS states,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM (VALUES ('avg_freight'), ('avg_delivery_days')) measures (measure)
LEFT JOIN (UNPIVOT complete ON COLUMNS('^avg') INTO NAME measure VALUE y) USING (measure)
GROUP BY measure
