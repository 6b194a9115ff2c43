"""Helpers for building small raw tables in tests."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.plans.marketplace import Marketplace
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.storage.warehouse import table_path

DEFAULT_ADDRESS = (1037, "vila nova", "SP")
DAY = timedelta(days=1)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(parsed_schema, rows), parsed_schema)


def make_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every raw table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def time_text(time: datetime | str | None) -> str | None:
    return None if time is None else str(time)


class RawDataBuilder:
    """Builder for raw test tables. Unspecified fields default to valid, typical values."""

    def __init__(self, spark: SparkSession, output_dir: Path) -> None:
        self.spark = spark
        self.rows: dict[str, list[tuple]] = defaultdict(list)
        self._folder = output_dir

    def add(self, table: str, *rows: tuple) -> None:
        self.rows[table].extend(rows)

    def order(
        self,
        order_id: str,
        purchased_at: datetime = datetime(2018, 3, 5, 10),
        *,
        person: str | None = None,
        address: tuple = DEFAULT_ADDRESS,
        status: str = "delivered",
        delivered_after: timedelta | None = 5 * DAY,
        promised_after: timedelta = 10 * DAY,
        seller: str = "s1",
        product: str = "p1",
        prices: Sequence[float | str | None] = (100,),
        freight: float = 0,
        payments: Sequence[float | str | None] | None = None,
        scores: Sequence[int | None] = (),
        reviewed_after: timedelta = 6 * DAY,
    ) -> None:
        """Add an order with its customer row, one item per price, its payments and its reviews."""
        customer_id = f"c-{order_id}"
        delivered_at = (
            None if delivered_after is None else purchased_at + delivered_after
        )
        timestamps = (
            purchased_at,
            purchased_at,
            purchased_at + DAY,
            delivered_at,
            purchased_at + promised_after,
        )
        self.add(
            "raw_orders", (order_id, customer_id, status, *map(time_text, timestamps))
        )
        self.add("raw_customers", (customer_id, person or f"u-{order_id}", *address))
        shipping_deadline = time_text(purchased_at + 2 * DAY)
        for sequence_number, price in enumerate(prices, start=1):
            item = (
                order_id,
                sequence_number,
                product,
                seller,
                shipping_deadline,
                money(price),
                money(freight),
            )
            self.add("raw_order_items", item)
        if payments is None:
            payments = [sum(money(price or 0) + money(freight) for price in prices)]
        for sequence_number, amount in enumerate(payments, start=1):
            self.add(
                "raw_order_payments",
                (order_id, sequence_number, "boleto", 1, money(amount)),
            )
        review_created_at = purchased_at + reviewed_after
        for sequence_number, score in enumerate(scores, start=1):
            review_dates = (
                time_text(review_created_at),
                time_text(review_created_at + DAY),
            )
            review = (
                f"r{sequence_number}-{order_id}",
                order_id,
                score,
                None,
                None,
                *review_dates,
            )
            self.add("raw_order_reviews", review)

    def seller(self, seller_id: str, address: tuple = DEFAULT_ADDRESS) -> None:
        self.add("raw_sellers", (seller_id, *address))

    def product(
        self, product_id: str, category: str | None, weight: int | None = 500
    ) -> None:
        self.add(
            "raw_products", (product_id, category, "40", "300", "2", weight, 20, 10, 15)
        )

    def write(self) -> str:
        """Write the rows added so far and return the output directory."""
        return write_tables(self._folder, self.rows)

    def market(self, **options) -> Marketplace:
        return Marketplace.open(self.spark, self.write(), **options)
