"""Column name constants for the star schema, shared by most models and reports."""

CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ADDRESS_COLUMNS = ("zip_code", "city", "state")
