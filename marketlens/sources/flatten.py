"""Flatten the nested messages emitted by extractors."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

SEPARATOR = "__"


def flatten_records(df: DataFrame, max_depth: int = 1) -> DataFrame:
    """Flatten struct fields into columns named ``parent__field``, up to ``max_depth`` levels deep.

    Deeper structs and all arrays are left intact. A flat table is returned unchanged.
    """

    def flatten_column(
        column: Column, name: str, data_type: DataType, depth: int
    ) -> Iterator[Column]:
        if not isinstance(data_type, StructType) or depth == max_depth:
            yield column.alias(name)
            return
        for field in data_type:
            child_name = f"{name}{SEPARATOR}{field.name}"
            yield from flatten_column(
                column[field.name], child_name, field.dataType, depth + 1
            )

    columns = []
    for field in df.schema:
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        columns.extend(
            flatten_column(F.col(quoted_name), field.name, field.dataType, 0)
        )
    return df.select(*columns)
