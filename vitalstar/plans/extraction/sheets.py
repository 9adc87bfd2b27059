"""Extraction and cleaning of sheets with arbitrary schemas, using their headers as columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    map_from_arrays,
    map_keys,
    map_values,
    when,
)

from vitalstar.functions.numbers import (
    is_whole_number,
    null_to_zero,
    percent,
    to_number,
    total,
)
from vitalstar.operators.cleaning import clean_cells
from vitalstar.operators.columns import with_columns_no_pushdown
from vitalstar.plans.warehouse import Warehouse
from vitalstar.sources.scratch import materialize
from vitalstar.sources.workbooks import read_deliveries, read_sheets

# A double represents every integer up to this magnitude exactly.
_MAX_EXACT_INTEGER = 2.0**53


def extract_sheet_table(
    deliveries_df: DataFrame,
    headers: Sequence[str] | None = None,
    *,
    infer_types: bool = True,
    legacy: bool = False,
) -> DataFrame:
    """Return data rows from readable workbooks as ``file_id``, ``row_no`` and a column per header.

    The headers default to those of the earliest readable delivery; the columns of other files are
    matched to them by name. With ``infer_types``, integer columns without nulls are cast to
    bigint and other numeric columns to double. All remaining columns are strings.
    """
    headers = (
        _first_headers(deliveries_df, legacy) if headers is None else list(headers)
    )
    sheets_df = read_sheets(
        deliveries_df.select("file_id", "workbook"), headers, legacy=legacy
    )
    rows_df = sheets_df.filter("row_no IS NOT NULL").select(
        "file_id", "row_no", "texts"
    )
    columns = [get("texts", position) for position in range(len(headers))]
    if infer_types and columns:
        rows_df = materialize(rows_df, "sheet-rows")
        dtypes = rows_df.agg(*map(_inferred_type, columns)).first()
        columns = [
            to_number(col).cast(dtype) if dtype else col
            for col, dtype in zip(columns, dtypes)
        ]
    return rows_df.select("file_id", "row_no", *columns).toDF(
        "file_id", "row_no", *headers
    )


def _first_headers(deliveries_df: DataFrame, legacy: bool) -> list[str]:
    readable_df = read_sheets(deliveries_df, wanted=(), legacy=legacy).filter(
        "error IS NULL"
    )
    earliest = (
        readable_df.orderBy("received_at", "file_id").select("headers.header").first()
    )
    if earliest is None:
        raise ValueError("None of the workbooks can be read")
    return earliest.header


def _inferred_type(text: Column) -> Column:
    """Return an aggregate that infers a column's numeric type, or null if it is not numeric."""
    number = to_number(text)
    integer_count = count_if(
        is_whole_number(number) & (F.abs(number) <= _MAX_EXACT_INTEGER)
    )
    is_numeric = (count("*") > 0) & (count(number) == count(text))
    return when(
        is_numeric, when(integer_count == count("*"), "bigint").otherwise("double")
    )


def _read_full_sheets(spark: SparkSession, source: str, legacy: bool) -> DataFrame:
    deliveries_df = read_deliveries(spark, source).select(
        "file_id", "source_file", "workbook"
    )
    return materialize(
        read_sheets(deliveries_df, legacy=legacy).drop("numeric"), "sheets"
    )


def _readable_file_metadata(sheets_df: DataFrame) -> DataFrame:
    metadata_df = sheets_df.filter("row_no IS NULL AND error IS NULL")
    return metadata_df.selectExpr(
        "file_id", "num_rows AS original_rows", "headers.name AS names"
    )


def _cleaned_rows(sheets_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``row_no`` and a map of cleaned ``cells`` keyed by column name."""
    rows_df = sheets_df.filter("row_no IS NOT NULL").join(
        _readable_file_metadata(sheets_df), "file_id"
    )
    mapped_df = with_columns_no_pushdown(
        rows_df, {"cells": map_from_arrays("names", "texts")}
    )
    return clean_cells(mapped_df.select("file_id", "row_no", "cells"))


def clean_workbook_sheets(
    spark: SparkSession, data_dir: str, legacy: bool = False
) -> DataFrame:
    """Clean workbook rows using only their header names, to preview a delivery in its own schema.

    Columns are not mapped to the warehouse schema. ``cells`` is a JSON object with all columns
    of the row's source sheet. The main derived fields are also returned as top-level columns.
    """
    return _cleaned_rows(_read_full_sheets(spark, data_dir, legacy)).selectExpr(
        "file_id",
        "row_no",
        "cells.geo_id AS geo_id",
        "try_cast(cells.periode_date AS date) AS periode_date",
        "try_cast(cells.total_deces_maternels_calcule AS double) AS total_deces_maternels_calcule",
        "try_cast(cells.total_deces_neonatals AS double) AS total_deces_neonatals",
        "to_json(cells) AS cells",
    )


def any_sheet_cleaning_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Clean each sheet and report data quality metrics for all its columns, including unknown ones.

    Cleaned rows are written to ``cleaned_sheets`` and read failures to ``unreadable_sheets``.
    """
    sheets_df = _read_full_sheets(spark, data_dir, legacy)
    warehouse = Warehouse(spark, warehouse_dir)
    failures_df = sheets_df.filter("error IS NOT NULL").select(
        "file_id", "source_file", "error"
    )
    warehouse.store("unreadable_sheets", failures_df)
    cleaned_df = warehouse.store("cleaned_sheets", _cleaned_rows(sheets_df))
    return warehouse.store(
        "cleaned_sheets_validation",
        _sheet_report(_readable_file_metadata(sheets_df), cleaned_df),
    )


def _sheet_report(metadata_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    # Clean the header row itself to derive the output columns, even for sheets with no data rows.
    headers_df = with_columns_no_pushdown(
        metadata_df, {"cells": map_from_arrays("names", "names")}
    )
    columns_df = clean_cells(headers_df).withColumn(
        "column_name", explode(map_keys("cells"))
    )
    file_stats_df = cleaned_df.groupBy("file_id").agg(
        count("*").alias("final_rows"),
        (count("*") - count_distinct(map_values("cells"))).alias("duplicates"),
    )
    cells_df = cleaned_df.select(
        "file_id", explode("cells").alias("column_name", "text")
    )
    column_stats_df = (
        cells_df.groupBy(*cells_df.columns)
        .count()
        .groupBy("file_id", "column_name")
        .agg(
            total(when(isnull("text"), F.col("count"))).alias("missing"),
            count("text").alias("distinct_values"),
            total(when(to_number(F.col("text")) < 0, F.col("count"))).alias(
                "negative_values"
            ),
        )
    )
    return (
        columns_df.join(file_stats_df, "file_id", "left")
        .join(column_stats_df, ["file_id", "column_name"], "left")
        .select(
            "file_id",
            "column_name",
            *[
                null_to_zero(name).alias(name)
                for name in ("original_rows", "final_rows", "duplicates")
            ],
            percent("missing", "final_rows").alias("missing_values_pct"),
            *[
                null_to_zero(name).alias(name)
                for name in ("distinct_values", "negative_values")
            ],
        )
    )
