-- uses: completed_sales, dim_sellers
WITH earnings AS (
    SELECT
        state,
        seller_id,
        count(DISTINCT order_id) AS orders,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
    FROM completed_sales JOIN dim_sellers USING (seller_id)
    WHERE state IS NOT NULL
    GROUP BY ALL
)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY revenue DESC, seller_id)::INT AS position,
    seller_id, orders, revenue,
    round(
        (100 * revenue / nullif(sum(revenue) OVER (PARTITION BY state), 0))::DECIMAL(28, 11), 2
    )::DOUBLE AS share_pct
FROM earnings
QUALIFY position <= 10
