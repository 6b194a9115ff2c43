-- The values that each labelled column may hold, wherever it occurs.
SELECT unnest(string_split(names, ' ')) AS column_name, string_split(labels, ' ') AS allowed
FROM (VALUES
    ('order_status', 'delivered shipped canceled unavailable invoiced processing approved created'),
    ('payment_type', 'credit_card boleto voucher debit_card not_defined'),
    ('review_score', '1 2 3 4 5'),
    (
        'customer_state seller_state',
        'AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO'
    ),
    ('is_late', 'true false'),
    ('sentiment', 'positive neutral negative'),
    ('customer_segment', 'new active at_risk churned'),
    ('rfm_segment', 'champions loyal_customers promising potential_loyalists at_risk lost'),
    ('campaign_type', 'second_purchase winback reactivation nurture loyalty_reward'),
    ('health_tier', 'excellent good at_risk critical'),
    ('trend_status', 'declining inactive stable')
) domains (names, labels)
UNION ALL
SELECT 'intervention_reason', [
    'No orders in past 90 days — possible churn',
    'Critical score and dropping — immediate outreach required',
    'At-risk score and worsening — schedule check-in',
    'Critical score — performance review needed',
    'At-risk score — monitor closely'
]
