-- uses: rfm_at_dates
SELECT
    customer_unique_id,
    cohort_month,
    date_diff('month', cohort_month, (FROM analysis_date)::DATE) AS months_since_first_order,
    COLUMNS('^(recency|frequency|monetary)'),
    round(list_avg([recency_score, frequency_score, monetary_score]), 2) AS rfm_score,
    rfm_segment,
    if(
        frequency = 1 AND recency_days BETWEEN 30 AND 60,
        'second_purchase',
        CASE rfm_segment
            WHEN 'at_risk' THEN 'winback'
            WHEN 'lost' THEN 'reactivation'
            WHEN 'promising' THEN 'nurture'
            WHEN 'potential_loyalists' THEN 'nurture'
            ELSE 'loyalty_reward'
        END
    ) AS campaign_type
FROM rfm_at_dates
WHERE days_back = 0
