"""Linear regression and correlation aggregates that return null on constant input.

This avoids floating-point noise and errors. In each row, both values must be non-null or both null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance(value: Column) -> Column:
    # Merging partial variances can leave a tiny residual for constant input, so use min and max.
    return F.min(value) < F.max(value)


def slope(y: Column, x: Column) -> Column:
    """Return the slope of the least-squares regression of ``y`` on ``x``."""
    return F.when(_has_variance(x), F.regr_slope(y, x))


def intercept(y: Column, x: Column) -> Column:
    """Return the intercept of the least-squares regression of ``y`` on ``x``."""
    return F.when(_has_variance(x), F.regr_intercept(y, x))


def correlation(y: Column, x: Column) -> Column:
    """Return the Pearson correlation of ``y`` and ``x``."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(_has_variance(x) & _has_variance(y), pearson)
