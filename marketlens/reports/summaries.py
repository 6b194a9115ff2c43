"""Helpers for small aggregated tables with one row per month, state, category or label.

These use windows that run in a single task. For tables that grow with the data, use
``marketlens.operators.ranking``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.statistics import intercept, slope


def global_row_number(*order_by: Column | str) -> Column:
    """Return the 1-based row number in the given order, aliased as ``position``."""
    return F.row_number().over(Window.orderBy(*order_by)).alias("position")


def window_aggregate(aggregate: Column, *partition_by: str) -> Column:
    """Apply an aggregate over each ``partition_by`` window, or the whole table if none is given."""
    return aggregate.over(Window.partitionBy(*partition_by))


def running_aggregate(aggregate: Column, *order_by: str) -> Column:
    """Apply a cumulative aggregate over the current and all preceding rows in the given order."""
    return aggregate.over(Window.orderBy(*order_by))


def fit_linear_regressions(
    df: DataFrame, label_col: str, specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Fit a least-squares regression for each entry of ``specs``, a map of name to ``(y, x)``.

    Returns one row per entry, even for empty input, with the ``slope``, the ``intercept`` and the
    number of ``points`` used. Rows where either column is null are ignored.
    """
    fits = []
    for name, (y_col, x_col) in specs.items():
        both_not_null = F.col(y_col).isNotNull() & F.col(x_col).isNotNull()
        y, x = (
            F.when(both_not_null, F.col(column).cast("double"))
            for column in (y_col, x_col)
        )
        fits.append(
            F.struct(
                F.lit(name).alias(label_col),
                F.count(x).alias("points"),
                slope(y, x).alias("slope"),
                intercept(y, x).alias("intercept"),
            )
        )
    return df.agg(F.array(*fits).alias("fits")).select(F.inline("fits"))
