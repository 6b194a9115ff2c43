-- Scores and segments at the analysis date (days_back 0) and 180 days before it.
-- uses: delivered_orders, analysis_date
WITH dates AS (
    SELECT days_back, (FROM analysis_date) - to_days(days_back) AS as_of
    FROM (VALUES (0), (180)) lookbacks (days_back)
),
measured AS (
    SELECT
        days_back,
        customer_unique_id,
        date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month,
        date_sub('day', max(order_purchase_timestamp), any_value(as_of)) AS recency_days,
        count(*) AS frequency,
        coalesce(sum(total_payment_value), 0)::DECIMAL(18, 2) AS monetary
    FROM delivered_orders JOIN dates ON days_back = 0 OR order_purchase_timestamp < as_of
    GROUP BY ALL
),
scored AS (
    SELECT
        *,
        ntile(5) OVER (same_date ORDER BY -recency_days, customer_unique_id)::INT AS r,
        ntile(5) OVER (same_date ORDER BY frequency, customer_unique_id)::INT AS f,
        ntile(5) OVER (same_date ORDER BY monetary, customer_unique_id)::INT AS m
    FROM measured
    WINDOW same_date AS (PARTITION BY days_back)
)
SELECT
    * RENAME (r AS recency_score, f AS frequency_score, m AS monetary_score),
    CASE
        WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'champions'
        WHEN r >= 3 AND f >= 3 THEN 'loyal_customers'
        WHEN r >= 4 AND f <= 2 THEN 'promising'
        WHEN r <= 2 THEN if(f >= 3, 'at_risk', 'lost')
        ELSE 'potential_loyalists'
    END AS rfm_segment
FROM scored
