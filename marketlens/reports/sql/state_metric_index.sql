-- uses: state_scorecard, rfm_by_state
WITH metrics AS (
    SELECT
        state,
        COLUMNS('^customer|late_pct|avg_review_score|avg_health_score|at_risk_pct')::DOUBLE
    FROM state_scorecard
    LEFT JOIN (SELECT DISTINCT state, at_risk_pct FROM rfm_by_state) USING (state)
)
SELECT
    *,
    coalesce(
        (value - min(value) OVER alike) / nullif(max(value) OVER alike - min(value) OVER alike, 0),
        0.5
    ) AS scaled
FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (state)) INTO NAME metric VALUE value)
WINDOW alike AS (PARTITION BY metric)
