"""Running Python over the partitions of a table, a bounded Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.session import apply_defaults

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Give ``function`` the batches of each partition. It yields the columns of output batches."""
    apply_defaults(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(run, struct)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Give ``function`` the rows of each partition, in order. It yields output rows."""
    return map_batches(
        rows,
        lambda batches: rows_to_column_batches(function(batches_to_rows(batches))),
        schema,
    )


def slice_batches(batches: Batches, rows: int = 500) -> Batches:
    """The batches cut smaller, for work that takes many times the memory of its input."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_column_batches(
    rows: Iterable[tuple], batch_rows: int = 256
) -> Iterator[list[list]]:
    """The rows, gathered into batches of columns."""
    for batch in batched(rows, batch_rows):
        yield [list(column) for column in zip(*batch, strict=True)]


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
