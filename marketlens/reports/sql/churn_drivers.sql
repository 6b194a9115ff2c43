-- uses: first_order_churn
WITH factors AS (
    SELECT churn_rate_pct AS y, COLUMNS('late_rate|freight')::DOUBLE FROM first_order_churn
)
SELECT
    driver,
    count(x) AS states,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE abs(slope) < 0.1 WHEN true THEN 'weak/no' WHEN false THEN 'meaningful' END AS strength
FROM (VALUES ('late_rate_pct'), ('avg_freight_first_order')) listed (driver)
LEFT JOIN (UNPIVOT factors ON COLUMNS(* EXCLUDE (y)) INTO NAME driver VALUE x) USING (driver)
GROUP BY driver
