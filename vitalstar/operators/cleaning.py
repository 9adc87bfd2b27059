"""Shuffle-free cleaning steps. Each applies to whichever of its columns are present.

Values are parsed by a lambda over an array instead of repeating the expression per column. Two
dozen copies are slow to plan, and make a generated method too long for the JVM to compile, which
nearly doubles the time per row.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    col,
    expr,
    get,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from vitalstar.functions.headers import (
    CAUSE_PREFIX,
    CAUSE_TOTAL,
    COUNTER_KEYWORDS,
    column_name,
)
from vitalstar.functions.numbers import (
    sum_columns,
    any_of,
    finite_or_null,
    null_to_zero,
    to_number,
)
from vitalstar.functions.periods import calendar_parts, parse_period
from vitalstar.functions.text import build_identifier, place_name
from vitalstar.operators.columns import normalize_column_names, get_numeric_columns
from vitalstar.schema import (
    AGE_BAND_COLUMNS,
    FACILITY,
    RAW_LOCATION_COLUMNS,
    STANDARD_HEADERS,
    quoted,
)

# Column names of the two neonatal death age bands in a free-form sheet.
SHEET_BANDS = tuple(column_name(STANDARD_HEADERS[band]) for band in AGE_BAND_COLUMNS)
# The location hierarchy, highest level first. The commune column has two possible names.
SHEET_LOCATION_COLUMNS = (*RAW_LOCATION_COLUMNS[:-1], "commune", FACILITY)


def _to_string_array(columns: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'string({quoted(name)})' for name in columns)})")


def parse_numeric_array(columns: Sequence[str]) -> Column:
    """Parse string columns into an array of numbers, with null for unparseable values."""
    return transform(_to_string_array(columns), to_number)


@cache
def place_in(name: str) -> Column:
    """Return the normalized location name from the given column."""
    return get(transform(_to_string_array([name]), place_name), 0)


@cache
def period_in(name: str) -> Column:
    """Parse the period label in the given column into a month, or null if it is invalid."""
    return parse_period(col(quoted(name)).cast("string"))


def get_counter_columns(rows: DataFrame) -> list[str]:
    """Return the count columns, identified by name."""
    return [
        name
        for name in rows.columns
        if name in SHEET_BANDS or any(keyword in name for keyword in COUNTER_KEYWORDS)
    ]


def get_cause_columns(rows: DataFrame) -> list[str]:
    """Return the per-cause maternal death columns, identified by name."""
    return [
        name
        for name in rows.columns
        if name.startswith(CAUSE_PREFIX) and name != CAUSE_TOTAL
    ]


def get_location_columns(rows: DataFrame) -> list[str]:
    """Return the location hierarchy columns that are present, highest level first."""
    existing_columns = set(rows.columns)
    return [name for name in SHEET_LOCATION_COLUMNS if name in existing_columns]


def fill_counters(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert counters to numbers, filling missing, unparseable or non-finite values with zero."""
    columns = get_counter_columns(rows) if columns is None else columns
    numeric_columns = [name for name in get_numeric_columns(rows) if name in columns]
    text_columns = [name for name in columns if name not in numeric_columns]
    values = {name: finite_or_null(col(quoted(name))) for name in numeric_columns}
    values |= {
        name: expr(f"_numbers[{index}]") for index, name in enumerate(text_columns)
    }
    parsed = (
        rows.withColumn("_numbers", parse_numeric_array(text_columns))
        if text_columns
        else rows
    )
    return parsed.withColumns(
        {name: null_to_zero(v) for name, v in values.items()}
    ).drop("_numbers")


def drop_unplaced(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any location column. Blank strings are kept."""
    conditions = [f"{name} IS NOT NULL" for name in get_location_columns(rows)]
    return rows.filter(" AND ".join(conditions)) if conditions else rows


def with_period(rows: DataFrame, label: str = "periode") -> DataFrame:
    """Add ``periode_date`` and its year, month, quarter and semester; null for an invalid label."""
    if label not in rows.columns:
        return rows
    with_date = rows.withColumn("periode_date", period_in(label))
    return with_date.withColumns(calendar_parts("periode_date"))


def normalize_places(rows: DataFrame) -> DataFrame:
    """Normalize location names and add their composite identifier, ``geo_id``."""
    location_columns = get_location_columns(rows)
    if not location_columns:
        return rows
    normalized = rows.withColumns({name: place_in(name) for name in location_columns})
    return normalized.withColumn("geo_id", build_identifier(*location_columns))


def with_totals(
    rows: DataFrame,
    causes: Sequence[str] | None = None,
    bands: Sequence[str] = SHEET_BANDS,
) -> DataFrame:
    """Add death totals across causes (ignoring nulls) and age bands (propagating nulls)."""
    causes = get_cause_columns(rows) if causes is None else causes
    totals = {}
    if causes:
        totals["total_deces_maternels_calcule"] = sum_columns(
            null_to_zero(quoted(name)) for name in causes
        )
    if set(bands) <= set(rows.columns):
        totals["total_deces_neonatals"] = sum_columns(map(col, bands))
    return rows.withColumns(totals)


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Clean a sheet with any schema, inferring column roles from its raw spreadsheet headers."""
    return (
        sheet.transform(normalize_column_names)
        .transform(drop_unplaced)
        .transform(fill_counters)
        .transform(with_period)
        .transform(normalize_places)
        .transform(with_totals)
    )


def clean_cells(rows: DataFrame) -> DataFrame:
    """Apply the :func:`clean_sheet` steps to rows whose source columns may differ.

    Each row has ``cells``, a map from normalized header names to strings. Numbers and dates
    produced by cleaning are also stored in that map as strings.
    """
    cells = col("cells")

    def get_cell(name: Column | str) -> Column:
        return try_element_at(cells, lit(name))

    def has_any_key(*names: str) -> Column:
        return any_of(map_contains_key(cells, name) for name in names)

    def clean_value(name: Column, text: Column) -> Column:
        is_counter = name.isin(*SHEET_BANDS) | any_of(
            map(name.contains, COUNTER_KEYWORDS)
        )
        count = (null_to_zero(to_number(text)) + 0.0).cast("string")
        normalized = when(name.isin(*SHEET_LOCATION_COLUMNS), place_name(text))
        return normalized.when(is_counter, count).otherwise(text)

    def sum_cells(names: Column) -> Column:
        return aggregate(
            names, lit(0.0), lambda acc, n: acc + get_cell(n).cast("double")
        )

    cause_keys = F.filter(
        map_keys(cells), lambda n: n.startswith(CAUSE_PREFIX) & (n != CAUSE_TOTAL)
    )
    calendar_fields = {"periode_date": col("_period"), **calendar_parts("_period")}
    has_early_band, has_late_band = map(has_any_key, SHEET_BANDS)
    derived_fields = {
        **{
            name: (has_any_key("periode"), part)
            for name, part in calendar_fields.items()
        },
        "geo_id": (
            has_any_key(*SHEET_LOCATION_COLUMNS),
            build_identifier(*map(get_cell, SHEET_LOCATION_COLUMNS)),
        ),
        "total_deces_maternels_calcule": (size(cause_keys) > 0, sum_cells(cause_keys)),
        "total_deces_neonatals": (
            has_early_band & has_late_band,
            sum_cells(lit(list(SHEET_BANDS))),
        ),
    }
    entries = [
        when(
            has_inputs,
            struct(lit(name).alias("name"), value.cast("string").alias("text")),
        )
        for name, (has_inputs, value) in derived_fields.items()
    ]
    retained_cells = map_filter(
        cells, lambda name, _: ~array_contains(map_keys("_added"), name)
    )
    return (
        rows.filter(
            ~any_of(
                has_any_key(name) & get_cell(name).isNull()
                for name in SHEET_LOCATION_COLUMNS
            )
        )
        .withColumn("cells", transform_values(cells, clean_value))
        .withColumn("_period", parse_period(get_cell("periode")))
        .withColumn("_added", map_from_entries(array_compact(array(*entries))))
        .withColumn("cells", map_concat(retained_cells, "_added"))
        .drop("_period", "_added")
    )
