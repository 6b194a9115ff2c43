-- Holds for tables that have rows.
-- uses: model_cells
SELECT
    model AS table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count
FROM model_cells
WHERE NOT regexp_matches(model, '^stg_')
GROUP BY ALL
