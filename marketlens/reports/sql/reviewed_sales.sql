-- Each sale once per valid review, or once if it has none.
-- uses: completed_sales, fact_reviews
SELECT sale.*, review_score
FROM completed_sales sale
LEFT JOIN fact_reviews review
    ON review.order_id = sale.order_id
    AND review_creation_date::DATE >= order_purchase_timestamp::DATE
