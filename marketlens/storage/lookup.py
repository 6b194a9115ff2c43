"""Static tables that are hash-partitioned so that small key lookups avoid a full scan."""

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.storage.files import Location
from marketlens.storage.warehouse import write_parquet

BUCKET_COLUMN = "bucket"

# The bucket count scales with the total size of the table's source files.
SOURCE_BYTES_PER_BUCKET = 256 * 2**20
MIN_BUCKETS = 8


class LookupTable:
    """A stored copy of ``rows``, derived from ``sources``, partitioned by hash bucket of ``key``.

    The table is written once per source fingerprint and reused across restarts.
    """

    def __init__(
        self, rows: DataFrame, key: str, sources: Sequence[Location], base_dir: str
    ) -> None:
        spark = rows.sparkSession
        source_bytes = sum(source.size() for source in sources)
        num_buckets = max(
            math.ceil(source_bytes / SOURCE_BYTES_PER_BUCKET), MIN_BUCKETS
        )
        self._bucket = F.pmod(F.hash(key), num_buckets).alias(BUCKET_COLUMN)

        cache_key = [
            rows.dtypes,
            num_buckets,
            *[(source.uri(), source.signature()) for source in sources],
        ]
        location = (
            Location(spark, base_dir)
            / hashlib.sha256(repr(cache_key).encode()).hexdigest()[:32]
        )
        bucketed_df = rows.select("*", self._bucket)
        if not location.is_complete():
            write_parquet(bucketed_df, location.path, partition_by=BUCKET_COLUMN)
        self._stored = spark.read.schema(bucketed_df.schema).parquet(location.path)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the given keys hash to, pruning the other buckets."""
        bucket_ids = [
            row[BUCKET_COLUMN]
            for row in keys_df.select(self._bucket).distinct().collect()
        ]
        return self._stored.filter(F.col(BUCKET_COLUMN).isin(bucket_ids)).drop(
            BUCKET_COLUMN
        )
