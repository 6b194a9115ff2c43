-- uses: stg_order_reviews
WITH written AS (
    SELECT DISTINCT review_id, review_score, review_comment_message AS message
    FROM stg_order_reviews
    WHERE review_score IS NOT NULL AND regexp_matches(review_comment_message, '[\pL\pM]')
),
stretches AS (
    SELECT *, string_split(unnest(regexp_extract_all(
        regexp_replace(nfc_normalize(lower(message)), '[ \t\r\n]+', ' ', 'g'),
        '[\pL\pM]+(?: [\pL\pM]+)*'
    )), ' ') AS words
    FROM written
),
terms AS (
    SELECT DISTINCT
        review_id, review_score, message,
        unnest(words || [words[place] || ' ' || words[place + 1] FOR place IN range(1, len(words))])
            AS term
    FROM stretches
)
SELECT
    term,
    count(*) AS reviews,
    count(*) FILTER (review_score < 3) AS negative_reviews,
    avg(review_score) AS avg_review_score,
    negative_reviews / reviews / (SELECT nullif(avg((review_score < 3)::INT), 0) FROM written)
        AS negative_lift
FROM terms
GROUP BY term
HAVING reviews >= 5
