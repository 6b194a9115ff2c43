-- uses: category_repeat_rate, title_cased
SELECT
    category,
    row_number() OVER (ORDER BY return_rate_pct DESC, category)::INT AS position,
    replace(titled, '_', ' ') AS label,
    cohort_size,
    return_rate_pct,
    avg(return_rate_pct) OVER () AS mean_rate_pct
FROM (FROM category_repeat_rate ORDER BY return_rate_pct DESC, category LIMIT 20)
JOIN title_cased ON text = category
