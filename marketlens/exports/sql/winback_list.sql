-- uses: rfm_segments, title_cased
SELECT
    customer_unique_id AS customer_id,
    coalesce(zip_code, '—') AS zip_code,
    coalesce(nullif(titled, ''), '—') AS city,
    state,
    rfm_segment AS segment,
    campaign_type AS campaign,
    recency_days, frequency, monetary,
    recency_score AS r_score,
    frequency_score AS f_score,
    monetary_score AS m_score,
    rfm_score,
    strftime(cohort_month, '%Y-%m') AS cohort_month
FROM rfm_segments
JOIN stg_customers USING (customer_unique_id)
LEFT JOIN title_cased ON text = stg_customers.city
WHERE segment IN ('at_risk', 'lost')
