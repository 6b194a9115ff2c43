"""Raw table schemas. The source enforces no constraints, so every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
COORDINATE = DoubleType()
AMOUNT = DecimalType(10, 2)
TIMESTAMP = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The nine tables of the operational database.
SOURCE_SCHEMAS = {
    "raw_orders": columns(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        order_purchase_timestamp=STRING,
        order_approved_at=STRING,
        order_delivered_carrier_date=STRING,
        order_delivered_customer_date=STRING,
        order_estimated_delivery_date=STRING,
    ),
    "raw_order_items": columns(
        order_id=STRING,
        order_item_id=LONG,
        product_id=STRING,
        seller_id=STRING,
        shipping_limit_date=STRING,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "raw_order_payments": columns(
        order_id=STRING,
        payment_sequential=LONG,
        payment_type=STRING,
        payment_installments=LONG,
        payment_value=AMOUNT,
    ),
    "raw_order_reviews": columns(
        review_id=STRING,
        order_id=STRING,
        review_score=LONG,
        review_comment_title=STRING,
        review_comment_message=STRING,
        review_creation_date=STRING,
        review_answer_timestamp=STRING,
    ),
    "raw_customers": columns(
        customer_id=STRING,
        customer_unique_id=STRING,
        customer_zip_code_prefix=LONG,
        customer_city=STRING,
        customer_state=STRING,
    ),
    "raw_products": columns(
        product_id=STRING,
        product_category_name=STRING,
        product_name_lenght=STRING,
        product_description_lenght=STRING,
        product_photos_qty=STRING,
        product_weight_g=LONG,
        product_length_cm=LONG,
        product_height_cm=LONG,
        product_width_cm=LONG,
    ),
    "raw_category_translation": columns(
        product_category_name=STRING, product_category_name_english=STRING
    ),
    "raw_sellers": columns(
        seller_id=STRING,
        seller_zip_code_prefix=LONG,
        seller_city=STRING,
        seller_state=STRING,
    ),
    "raw_geolocation": columns(
        geolocation_zip_code_prefix=LONG,
        geolocation_lat=COORDINATE,
        geolocation_lng=COORDINATE,
        geolocation_city=STRING,
        geolocation_state=STRING,
    ),
}

# The source tables plus the archived seller extracts, the change feed and the state lookup table.
RAW_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "raw_seller_extracts": StructType(
        [*SOURCE_SCHEMAS["raw_sellers"], StructField("extracted_at", TIMESTAMP)]
    ),
    "raw_order_feed": columns(
        feed_sequence=LONG,
        extracted_at=TIMESTAMP,
        record=SOURCE_SCHEMAS["raw_orders"],
        meta=columns(
            source_table=STRING,
            key_columns=ArrayType(STRING),
            batch=columns(batch_number=LONG, attempt=LONG),
        ),
    ),
    "state_lookup": columns(
        state_code=STRING,
        state_name=STRING,
        centre_lat=COORDINATE,
        centre_lng=COORDINATE,
        macro_region=STRING,
    ),
}
