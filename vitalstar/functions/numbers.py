"""Numeric expressions that never fail on dirty input, with or without ANSI mode."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    try_divide,
    try_multiply,
    when,
)

# Matches decimal and scientific notation. A cast alone would also accept "1d" and "nan".
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def to_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    Most counter values are "0", so a fast path skips the regex for them.
    """
    parsed = finite_or_null(text.try_cast("double"))
    return when(text == "0", 0.0).when(text.rlike(_NUMBER_PATTERN), parsed)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return null_to_zero(F.sum(value))


def mean(column_name: str) -> Column:
    """Average a column as a double, since a decimal average would be rounded."""
    return avg(col(column_name).cast("double"))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_whole_number(value: Column) -> Column:
    """Check whether a double has no fractional part."""
    return value == rint(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def prorate(
    amount: Column, numerator: Column, denominator: Column, decimal_type: str
) -> Column:
    """Compute ``amount * numerator / denominator`` for an integer ratio, using exact decimals.

    Ties round away from zero. Returns null if ``denominator`` is zero or the result overflows.
    """
    product = amount.cast("decimal(12,2)") * numerator.cast("decimal(10,0)")
    return try_divide(product, denominator.cast("decimal(12,0)")).try_cast(decimal_type)
