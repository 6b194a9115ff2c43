"""Read and overwrite raw tables."""

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from marketlens.concurrency import map_concurrently
from marketlens.functions.times import utc_literal
from marketlens.sources.schemas import RAW_SCHEMAS, STRING
from marketlens.storage.files import Location
from marketlens.storage.warehouse import Warehouse

# Tables whose numeric columns arrive as strings from some extractors. Staging casts either form.
TABLES_WITH_STRING_NUMERICS = ("raw_order_payments",)

OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from a directory of Parquet tables, with its declared schema."""
    return RawTables(Warehouse(spark, data_dir))[name]


def cast_to_declared_types(df: DataFrame, name: str) -> DataFrame:
    """Cast columns to the declared schema of raw table ``name``, so ``read_raw`` can read them.

    As in staging, values that fail to cast become null, for the data quality checks to detect.
    Undeclared columns and unknown tables are left unchanged.
    """
    cast_exprs = {}
    for field in RAW_SCHEMAS.get(name, []):
        if field.name in df.columns:
            column = F.col(field.name)
            if df.schema[field.name].dataType == TimestampType():
                column = F.date_format(column, OFFSET_TIMESTAMP_FORMAT)
            cast_exprs[field.name] = column.try_cast(field.dataType)
    return df.withColumns(cast_exprs)


class RawTables(dict[str, DataFrame]):
    """A warehouse's raw tables, keyed by name and loaded lazily on first access."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__()
        self._warehouse = warehouse

    def __missing__(self, name: str) -> DataFrame:
        reader = self._warehouse.spark.read
        path = self._warehouse.path(name)
        schema = RAW_SCHEMAS[name]
        if name in TABLES_WITH_STRING_NUMERICS:
            string_cols = {
                column
                for column, dtype in reader.parquet(path).dtypes
                if dtype == "string"
            }
            fields = [
                StructField(field.name, STRING) if field.name in string_cols else field
                for field in schema
            ]
            schema = StructType(fields)
        return self.setdefault(name, reader.schema(schema).parquet(path))

    def locations(self, *names: str) -> list[Location]:
        """Return the storage locations of the named tables."""
        return [
            Location(self._warehouse.spark, self._warehouse.path(name))
            for name in names
        ]


def utc_now() -> datetime:
    """Return the current UTC time as a naive ``datetime``."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_extraction_times(extracts: DataFrame) -> list[datetime]:
    """Return the distinct ``extracted_at`` timestamps in a table of full extracts, oldest first."""
    return sorted(
        row.extracted_at for row in extracts.select("extracted_at").distinct().collect()
    )


def load_extract(
    warehouse: Warehouse, name: str, extract: DataFrame, extracted_at: datetime
) -> DataFrame:
    """Overwrite a raw table with a timestamped full extract, so reruns never duplicate rows."""
    return warehouse.replace(
        name, extract.withColumn("extracted_at", utc_literal(extracted_at))
    )


def load_extracts(
    warehouse: Warehouse,
    names: Collection[str],
    read_table: Callable[[str], DataFrame],
    extracted_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Load several tables concurrently with a shared extraction time, which defaults to now."""
    extraction_time = extracted_at or utc_now()
    return map_concurrently(
        warehouse.spark,
        names,
        lambda name: load_extract(warehouse, name, read_table(name), extraction_time),
    )
