SELECT
    feed_sequence,
    extracted_at,
    record.order_id AS record__order_id,
    record.customer_id AS record__customer_id,
    record.order_status AS record__order_status,
    record.order_purchase_timestamp AS record__order_purchase_timestamp,
    record.order_approved_at AS record__order_approved_at,
    record.order_delivered_carrier_date AS record__order_delivered_carrier_date,
    record.order_delivered_customer_date AS record__order_delivered_customer_date,
    record.order_estimated_delivery_date AS record__order_estimated_delivery_date,
    meta.source_table AS meta__source_table,
    meta.key_columns AS meta__key_columns,
    meta.batch AS meta__batch
FROM raw_order_feed
