-- uses: fact_orders, seller_versions
SELECT
    order_id, order_item_id, seller_id, order_purchase_timestamp, price,
    zip_code, city, state, valid_from, valid_to
FROM fact_orders JOIN seller_versions USING (seller_id)
WHERE order_purchase_timestamp >= valid_from
    AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
