-- uses: kpi_overview, state_scorecard, monthly_revenue, rfm_segment_summary, campaign_summary
-- uses: cohort_matrix, top_repeat_categories, health_tier_trend, rfm_by_state, health_by_state
SELECT 'kpi' AS section, *
FROM (SELECT 'all' AS entry, COLUMNS(*)::DOUBLE FROM kpi_overview)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (entry))))
UNION ALL
SELECT 'geo', *
FROM (SELECT state, COLUMNS(* EXCLUDE (state, state_name, region))::DOUBLE FROM state_scorecard)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (state))))
UNION ALL
SELECT 'geo', state, 'rfm.' || rfm_segment, customers
FROM rfm_by_state SEMI JOIN state_scorecard USING (state)
UNION ALL
SELECT 'geo', state, 'health_tiers.' || health_tier, count(*)
FROM seller_health SEMI JOIN state_scorecard USING (state)
GROUP BY ALL
UNION ALL
SELECT 'monthly', *
FROM (SELECT month, COLUMNS(* EXCLUDE (month))::DOUBLE FROM monthly_revenue)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (month))))
UNION ALL
SELECT 'rfm', *
FROM (SELECT rfm_segment, COLUMNS(* EXCLUDE (rfm_segment))::DOUBLE FROM rfm_segment_summary)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (rfm_segment))))
UNION ALL
SELECT 'campaigns', *
FROM (SELECT campaign_type, COLUMNS(* EXCLUDE (campaign_type))::DOUBLE FROM campaign_summary)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (campaign_type))))
UNION ALL
SELECT 'cohort', cohort, unnest(offsets)::VARCHAR, unnest(rates) FROM cohort_matrix
UNION ALL
SELECT 'cats', *
FROM (SELECT category, COLUMNS(* EXCLUDE (category, label))::DOUBLE FROM top_repeat_categories)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (category))))
UNION ALL
SELECT 'health_summary', *
FROM (
    SELECT health_tier || '|' || trend_status AS entry, COLUMNS('sellers|pct|avg')::DOUBLE
    FROM health_tier_trend
    WHERE '(all)' NOT IN (health_tier, trend_status)
)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (entry))))
