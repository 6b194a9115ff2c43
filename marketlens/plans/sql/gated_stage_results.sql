-- uses: raw_quality_gate, model_assertions
WITH stages (stage_number, stage) AS (
    VALUES
        (1, 'load'), (2, 'raw_validation'), (3, 'staging'), (4, 'snapshot'), (5, 'marts'),
        (6, 'dashboard'), (7, 'alert')
),
checks AS (
    SELECT 2 AS stage_number, success FROM raw_quality_gate
    UNION ALL
    SELECT if(regexp_matches(model, '^stg_'), 3, 5), success FROM model_assertions
),
counted AS (
    SELECT
        stage_number,
        stage,
        count(*) FILTER (success) AS passed,
        count(*) FILTER (NOT success) AS failed,
        sum(failed) OVER (ORDER BY stage_number) > failed AS skipped
    FROM stages LEFT JOIN checks USING (stage_number)
    GROUP BY stage_number, stage
)
SELECT
    stage_number,
    stage,
    if(skipped, 'skipped', if(failed > 0, 'failed', 'succeeded')) AS status,
    if(skipped, NULL, passed) AS passed_checks,
    if(skipped, NULL, failed) AS failed_checks
FROM counted
