-- uses: readable_times
SELECT raw_order_reviews.* REPLACE (
    asked.utc AS review_creation_date,
    answered.utc AS review_answer_timestamp
)
FROM raw_order_reviews
LEFT JOIN readable_times asked ON asked.text = review_creation_date
LEFT JOIN readable_times answered ON answered.text = review_answer_timestamp
