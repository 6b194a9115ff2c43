-- uses: delivered_orders
WITH persons AS (
    SELECT list_sort(list(DISTINCT order_purchase_timestamp)) AS times
    FROM delivered_orders
    GROUP BY customer_unique_id
),
periods AS (
    SELECT date_sub('day', times[1], times[2]) // 30 * 30 AS from_day, count(*) AS customers
    FROM persons
    WHERE len(times) > 1
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        100 * customers / sum(customers) OVER () AS share_pct,
        100 * sum(customers) OVER (ORDER BY from_day) / sum(customers) OVER () AS cumulative_pct
    FROM periods
)
SELECT
    from_day, from_day + 29 AS to_day, customers, round(COLUMNS('_pct$')::DECIMAL(28, 9), 1)::DOUBLE
FROM shares
