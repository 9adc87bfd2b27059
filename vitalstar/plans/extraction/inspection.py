"""Schema checks to run on delivered workbooks before using their data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    array_union,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    when,
)

from vitalstar.functions.headers import (
    CAUSE_PREFIX,
    CAUSE_TOTAL,
    COUNTER_KEYWORDS,
    column_names,
)
from vitalstar.functions.numbers import any_of, is_whole_number, to_number, total
from vitalstar.operators.columns import named
from vitalstar.schema import MEASURES, STANDARD_HEADERS
from vitalstar.sources.tables import literal_rows
from vitalstar.sources.workbooks import read_deliveries, read_sheets


def _readable_sheets(
    spark: SparkSession, source: str, selected_headers: list[str] | None, legacy: bool
) -> DataFrame:
    deliveries_df = read_deliveries(spark, source).select("file_id", "workbook")
    return read_sheets(deliveries_df, selected_headers, legacy=legacy).filter(
        "error IS NULL"
    )


def normalize_headers(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    """Normalize workbook headers to unique column names, and flag counter and cause columns."""
    headers_df = _readable_sheets(spark, data_dir, [], legacy).select(
        "file_id", inline("headers")
    )
    name = col("name")
    return headers_df.select(
        "file_id",
        "column_no",
        "header",
        name.alias("clean_name"),
        any_of(name.contains(keyword) for keyword in COUNTER_KEYWORDS).alias(
            "is_counter"
        ),
        (name.startswith(CAUSE_PREFIX) & (name != CAUSE_TOTAL)).alias("is_cause"),
    )


def validate_workbook_schema(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    """Validate each workbook's headers against the standard headers by exact match.

    A missing header makes the file invalid; an extra one is only reported.
    """
    expected = lit(list(STANDARD_HEADERS.values()))
    actual = col("headers.header")
    headers_df = _readable_sheets(spark, data_dir, [], legacy).select(
        "file_id",
        array_except(expected, actual).alias("missing"),
        explode(array_union(expected, actual)).alias("header"),
    )
    header = col("header")
    status = (
        when(array_contains("missing", header), "missing")
        .when(array_contains(expected, header), "present")
        .otherwise("extra")
    )
    is_valid = array_size("missing") == 0
    return headers_df.select(
        "file_id", header, status.alias("finding"), is_valid.alias("is_valid")
    )


def workbook_schema_info(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    """Infer the type and count the missing values of every column in each workbook."""
    # Explode each file's metadata row into its headers, and each data row into its cells.
    cells_df = _readable_sheets(spark, data_dir, None, legacy).select(
        "file_id",
        "num_rows",
        array_size("headers").alias("num_columns"),
        posexplode(arrays_zip("headers", "texts")).alias("position", "cell"),
    )
    text = col("cell.texts")
    metadata_cols = ("column_no", "header", "num_columns", "num_rows")
    cells_df = cells_df.select("*", "cell.headers.*", to_number(text).alias("number"))
    count_exprs = {
        "filled": count(text),
        "numbers": count("number"),
        "whole_numbers": count_if(is_whole_number(col("number"))),
    }
    # Count cells with a hash aggregate first, then combine each count with its header metadata.
    column_stats_df = (
        cells_df.groupBy("file_id", "position", *metadata_cols)
        .agg(*named(count_exprs))
        .groupBy("file_id", "position")
        .agg(*[F.max(name).alias(name) for name in (*metadata_cols, *count_exprs)])
    )
    row_count = col("num_rows")
    inferred_type = (
        when((row_count == 0) | (col("numbers") < col("filled")), "text")
        .when(col("whole_numbers") == row_count, "integer")
        .otherwise("double")
    )
    return column_stats_df.select(
        "file_id",
        "column_no",
        "header",
        inferred_type.alias("inferred_type"),
        "num_columns",
        "num_rows",
        (row_count - col("filled")).alias("missing_count"),
    )


def workbook_type_check(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    """Validate each standard column's type across workbooks, counting invalid files and cells."""
    expected_headers = list(STANDARD_HEADERS.values())
    names = lit(column_names(expected_headers))
    cells_df = _readable_sheets(spark, data_dir, expected_headers, legacy).select(
        "*", posexplode(names).alias("position", "name")
    )
    text = get("texts", "position")
    is_numeric = get("numeric", "position")
    is_measure = get(lit([name in MEASURES for name in STANDARD_HEADERS]), "position")
    is_invalid_number = text.isNotNull() & ~is_numeric & to_number(text).isNull()
    file_stats_df = cells_df.groupBy("position", "file_id").agg(
        bool_or(array_contains("headers.name", col("name"))).alias("present"),
        count_if(when(is_measure, is_invalid_number).otherwise(is_numeric)).alias(
            "wrong"
        ),
    )
    invalid_file_id = when(col("wrong") > 0, col("file_id"))
    count_exprs = {
        "files_present": count_if("present"),
        "files_absent": count_if(~col("present")),
        "files_wrong": count(invalid_file_id),
        "wrong_cells": total("wrong"),
    }
    column_stats_df = file_stats_df.groupBy("position").agg(
        *named(count_exprs), F.min(invalid_file_id).alias("first_file_id")
    )
    report_df = _expected_types(spark).join(column_stats_df, "position", "left")
    return report_df.fillna(0, list(count_exprs)).drop("position")


def _expected_types(spark: SparkSession) -> DataFrame:
    schema = {"position": "int", "column_name": "string", "expected_type": "string"}
    rows = [
        dict(zip(schema, (position, name, "numeric" if name in MEASURES else "text")))
        for position, name in enumerate(STANDARD_HEADERS)
    ]
    return literal_rows(spark, rows, schema)
