"""Column expressions for assigning, mapping and sorting labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_LABEL = "(all)"
UNKNOWN_LABEL = "(unknown)"


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first rule whose condition is true."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def lookup_label(labels: Mapping[str, str], column: str) -> Column:
    """Look up the column's value in ``labels``, returning null if it is not found."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.try_element_at(label_map, F.col(column))


def label_position(labels: Sequence[str], column: str) -> Column:
    """Return the 1-based index of the column's value in ``labels``, or 0 if it is not found."""
    return F.array_position(F.lit(list(labels)), F.col(column))


def coalesce_all_label(dimension: str) -> Column:
    """Label a cube dimension's subtotal rows ``(all)``. Assumes the input values are non-null."""
    return F.coalesce(F.col(dimension), F.lit(ALL_LABEL)).alias(dimension)
