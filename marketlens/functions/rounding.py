"""Exact rounding of quotients, using round half away from zero.

Rounded values determine tiers and labels, so every digit must be correct. Binary floating point
can misround ties such as 41 / 40 = 1.025, so these functions use integer and decimal division
instead. Every quotient is null when its denominator is null or zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def truncated_quotient(numerator: Column, denominator: Column | int) -> Column:
    """Return the quotient truncated toward zero, as a bigint."""
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_quotient(numerator: Column, denominator: Column | int) -> Column:
    """Return the quotient rounded to a bigint."""
    divisor = F.lit(denominator)
    doubled_quotient = truncated_quotient(numerator * 2, F.when(divisor != 0, divisor))
    return F.round(doubled_quotient * Decimal("0.5")).cast("bigint")


def ratio(numerator: Column, denominator: Column | int, digits: int) -> Column:
    """Return the quotient rounded to ``digits`` decimal places, as a double."""
    return rounded_quotient(numerator * 10**digits, denominator) / 10**digits


def percent(part: Column, total: Column, digits: int = 1) -> Column:
    """Return ``part`` as a rounded percentage of ``total``."""
    return rounded_quotient(part * 10 ** (digits + 2), total) / 10**digits


def money_ratio(amount: Column, denominator: Column) -> Column:
    """Divide an amount and round the result to the nearest cent."""
    return (rounded_quotient(amount * 100, denominator) * F.lit(Decimal("0.01"))).cast(
        MONEY_TYPE
    )


def round_to_currency_units(amount: Column) -> Column:
    """Round a decimal amount to whole currency units."""
    return F.round(amount, 0).cast(MONEY_TYPE)


def to_scaled_integer(column: Column | str, digits: int) -> Column:
    """Convert a double already rounded to ``digits`` places to a bigint scaled by 10**digits."""
    value = F.col(column) if isinstance(column, str) else column
    return F.rint(value * 10**digits).cast("bigint")


def mean(column: str, digits: int) -> Column:
    """Aggregate: return the rounded mean of an integer column, ignoring nulls."""
    return ratio(F.sum(column), F.count(column), digits)


def mean_of_rounded(column: str, digits: int) -> Column:
    """Aggregate: return the mean of doubles with ``digits`` decimal places, at the same scale."""
    return (
        rounded_quotient(F.sum(to_scaled_integer(column, digits)), F.count(column))
        / 10**digits
    )


def mean_money(column: str) -> Column:
    """Aggregate: return the mean amount rounded to the nearest cent, ignoring nulls."""
    return money_ratio(F.sum(column), F.count(column))


def percent_where(condition: Column, digits: int = 1) -> Column:
    """Aggregate: return the rounded percentage of rows that match ``condition``."""
    return percent(F.count_if(condition), F.count("*"), digits)


def sum_money(amount: Column | str) -> Column:
    """Aggregate: return the exact sum of amounts, treating null as zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)
