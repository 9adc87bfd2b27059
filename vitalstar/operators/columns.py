"""Operators for renaming and selecting columns, and for validating and enforcing schemas."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct
from pyspark.sql.types import NumericType

from vitalstar.functions.headers import column_names
from vitalstar.functions.numbers import nan_to_null
from vitalstar.schema import SchemaDict, quoted

log = logging.getLogger(__name__)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns while blocking predicate pushdown, so later filters do not recompute them.

    The optimizer pushes a filter below the projections it depends on by inlining their
    expressions. For a predicate on many parsed columns, this reparses every value and makes
    constraint propagation exponential in the column count. Generator outputs are not inlined.
    """
    return rows.select("*", inline(array(struct(*named(columns)))))


def null_cells(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Rename every column to a unique snake_case name derived from its header."""
    return rows.toDF(*column_names(rows.columns))


def get_numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def replace_nans_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns(
        {name: nan_to_null(col(quoted(name))) for name in float_columns}
    )


def conform_to_schema(
    rows: DataFrame, schema: SchemaDict, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Select and cast exactly the schema's columns, using defaults for missing ones and nulls."""
    existing_columns = set(rows.columns)
    cast_exprs = [
        f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
        for name, dtype in schema.items()
    ]
    fill_exprs = {
        name: coalesce(quoted(name), lit(default).cast(schema[name]))
        for name, default in (defaults or {}).items()
    }
    return rows.selectExpr(*cast_exprs).withColumns(fill_exprs)


@dataclass(frozen=True)
class SchemaDifference:
    """Differences between an actual and an expected schema. Extra columns are allowed."""

    missing: list[str]
    extra: list[str]
    mistyped: list[str]

    @property
    def is_valid(self) -> bool:
        """Whether every expected column is present with the expected type."""
        return not self.missing and not self.mistyped


def compare_schema(
    rows: DataFrame, expected: SchemaDict | Iterable[str]
) -> SchemaDifference:
    """Compare a DataFrame's columns with an expected schema or list of column names."""
    actual = dict(rows.dtypes)
    if not isinstance(expected, dict):
        expected = {name: actual.get(name) for name in expected}
    return SchemaDifference(
        missing=[name for name in expected if name not in actual],
        extra=[name for name in actual if name not in expected],
        mistyped=[
            name for name, dtype in expected.items() if actual.get(name, dtype) != dtype
        ],
    )


def validate_schema(rows: DataFrame, expected: SchemaDict | Iterable[str]) -> None:
    """Raise on missing columns or type mismatches, and log a warning for extra columns."""
    difference = compare_schema(rows, expected)
    if not difference.is_valid:
        raise ValueError(
            f"Missing columns {difference.missing}, mistyped {difference.mistyped}"
        )
    if difference.extra:
        log.warning("Ignoring unexpected columns %s", difference.extra)
