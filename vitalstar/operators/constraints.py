"""Row-level, uniqueness and referential integrity constraints.

A row rule is a predicate that is true when the row *violates* it. Rules are passed as a mapping
keyed by name. As with a SQL check constraint, a null result is not a violation.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from vitalstar.functions.numbers import sum_columns, any_of
from vitalstar.functions.periods import calendar_parts
from vitalstar.operators.columns import named
from vitalstar.operators.statistics import aggregate_per_column

Rules = Mapping[str, Column]

# Valid ranges for calendar fields, and the plausible range of reporting years.
CALENDAR_RANGES = {"mois": (1, 12), "trimestre": (1, 4), "semestre": (1, 2)}
PLAUSIBLE_YEARS = (2020, 2030)
# Two values are considered unequal when they differ by at least this much.
TOLERANCE = 0.01


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


def any_null(columns: Iterable[str]) -> Column:
    """Flag rows where any of the columns is null."""
    return any_of(map(isnull, columns))


def any_negative(columns: Iterable[str]) -> Column:
    """Flag rows where any of the columns is negative."""
    return any_of(col(name) < 0 for name in columns)


def out_of_range(
    column: str, low: Any, high: Any, *, nulls_fail: bool = False
) -> Column:
    """Flag rows where the value is outside an inclusive range."""
    is_violation = ~col(column).between(low, high)
    return is_violation | isnull(column) if nulls_fail else is_violation


def not_in(column: str, allowed_values: Iterable[Any]) -> Column:
    """Flag rows where the value is not one of the allowed values."""
    return ~col(column).isin(list(allowed_values))


def differs_from_sum(total_column: str, component_columns: Iterable[str]) -> Column:
    """Flag rows where a total differs from the sum of its components."""
    return (
        F.abs(col(total_column) - sum_columns(map(col, component_columns))) >= TOLERANCE
    )


def invalid_calendar_fields() -> Column:
    """Flag rows where the month, quarter or semester is out of range."""
    return any_of(
        out_of_range(name, *bounds) for name, bounds in CALENDAR_RANGES.items()
    )


def calendar_date_mismatch(date_column: str) -> Column:
    """Flag rows where the year, month, quarter or semester does not match the date column."""
    return any_of(
        col(name) != part for name, part in calendar_parts(date_column).items()
    )


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if it violates none."""
    return coalesce(*[when(is_violation, name) for name, is_violation in rules.items()])


def find_rule_violations(
    rows: DataFrame, rules: Rules, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per violation, with the input row's identifiers and the ``check_name``."""
    violated_rules = array(
        *[when(is_violation, name) for name, is_violation in rules.items()]
    )
    exploded = rows.select(*id_columns, explode(violated_rules).alias("check_name"))
    return exploded.filter("check_name IS NOT NULL")


def check_rules(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass."""
    flags = rows.select(*named(rules))
    counts = aggregate_per_column(
        flags, list(rules), rows_checked="count(*)", violations="count_if({0})"
    )
    results = counts.withColumn("check_passed", col("violations") == 0)
    return results.withColumnRenamed("column_name", "check_name")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``occurrences`` count."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_orphan_keys(rows: DataFrame, key: str, target: DataFrame) -> DataFrame:
    """Return the non-null foreign keys missing from the target, with their ``orphan_rows`` count.

    Keys are aggregated before the join, so a hot key reaches it as a single row. An outer join is
    used because the optimizer would push an anti join below the aggregation.
    """
    key_counts = (
        rows.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("orphan_rows"))
    )
    target_keys = target.select(key, lit(True).alias("_known"))
    return (
        key_counts.join(target_keys, key, "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintViolation` with up to five examples if there are any violations."""
    examples = violations.orderBy(*violations.columns).take(5)
    if examples:
        raise ConstraintViolation(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`ConstraintViolation` if there are duplicate keys."""
    require_no_violations(
        find_duplicate_keys(rows, keys), f"Repeated values of ({', '.join(keys)})"
    )
