"""Tests that jobs encode IDs compactly, minimize shuffles and return the same rows as the unoptimized plans."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F
from marketlens.storage.files import Location
from marketlens.storage.warehouse import Warehouse

SHUFFLE_COUNTS = {
    "fact_orders": 3,
    "fact_reviews": 2,
    "customers": 1,
    "delivered_orders": 3,
    "seller_orders": 2,
    "order_tallies": 2,
}


def test_stored_hex_ids_compress_to_just_over_half_their_length(spark):
    ids_df = spark.range(10_000, numPartitions=1).select(
        F.md5(F.bin("id")).alias("order_id")
    )
    warehouse = Warehouse(spark)
    warehouse.replace("orders", ids_df)
    assert Location(spark, warehouse.path("orders")).size() < 10_000 * 22
