-- Every time text that can be read, with the UTC time that it stands for.
WITH texts AS (
    SELECT unnest([
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ]) AS text
    FROM (FROM raw_orders UNION ALL SELECT unnest(record) FROM raw_order_feed)
    UNION SELECT shipping_limit_date FROM raw_order_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp]) FROM raw_order_reviews
),
parts AS (
    SELECT text, unnest(regexp_extract(
        trim(text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['on_date', 'at_time', 'direction', 'zone_hours', 'zone_minutes']
    ))
    FROM texts
),
moments AS (
    SELECT
        text,
        try_cast(trim(on_date || ' ' || at_time) AS TIMESTAMP) AS wall_clock,
        coalesce(
            try_cast(direction || zone_hours AS INT) * 60
                + try_cast(direction || zone_minutes AS INT),
            0
        ) AS ahead
    FROM parts
    WHERE on_date >= '0001' AND at_time < '24'
)
SELECT text, wall_clock - to_minutes(ahead) AS utc
FROM moments
WHERE abs(ahead) <= 18 * 60
