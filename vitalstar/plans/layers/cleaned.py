"""Cleaned layer: raw reports with numeric counts, parsed periods and normalized locations."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day

from vitalstar.functions.numbers import finite_or_null, null_to_zero
from vitalstar.functions.periods import calendar_parts
from vitalstar.operators import cleaning
from vitalstar.operators.profile import validation_report
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import (
    ANTENATAL_PROPORTION,
    AGE_BAND_COLUMNS,
    CAUSE_COLUMNS,
    CLEANED_SCHEMA,
    COUNT_COLUMNS,
    LOCATION_COLUMNS,
    PROPORTIONS,
    RAW_COMMUNE,
    SOURCE_SCHEMA,
)
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.tables import read_reports, read_table

log = logging.getLogger(__name__)


def filter_complete_locations(raw_df: DataFrame) -> DataFrame:
    """Rename the raw commune column and keep reports with all six location columns populated."""
    return cleaning.drop_unplaced(raw_df.withColumnRenamed(RAW_COMMUNE, "commune"))


def clean_proportion(col_name: str) -> Column:
    """Replace missing or non-finite values: 0 for death proportions, null for antenatal coverage."""
    value = finite_or_null(col(col_name))
    return value if col_name == ANTENATAL_PROPORTION else null_to_zero(value)


def clean(raw_df: DataFrame) -> DataFrame:
    """Clean raw reports, passing through non-source columns such as lineage.

    Missing counts are treated as zero deaths. Only reports with an incomplete location are
    dropped; duplicates and reports with invalid periods are retained.
    """
    return (
        filter_complete_locations(raw_df)
        .transform(cleaning.fill_counters, COUNT_COLUMNS)
        .withColumns({col_name: clean_proportion(col_name) for col_name in PROPORTIONS})
        .transform(cleaning.with_period)
        .transform(cleaning.normalize_places)
        .transform(cleaning.with_totals, CAUSE_COLUMNS, AGE_BAND_COLUMNS)
    )


def store_validation_report(
    warehouse: Warehouse, raw_df: DataFrame, run: Run
) -> DataFrame:
    """Write and return the cleaning validation report for a batch of raw reports."""
    derived_cols = [
        name
        for name in CLEANED_SCHEMA
        if name not in (*SOURCE_SCHEMA, *LOCATION_COLUMNS)
    ]
    report_df = validation_report(
        raw_df, clean(raw_df).select(*CLEANED_SCHEMA), derived_cols
    )
    return warehouse.log("cleaned_reports_validation", report_df, run)


def count_location_spellings(raw_df: DataFrame) -> DataFrame:
    """Count ``reports`` per raw spelling of a location hierarchy, then normalize the locations.

    Aggregating first normalizes each spelling once instead of once per report.
    """
    counts_df = (
        filter_complete_locations(raw_df)
        .groupBy(*LOCATION_COLUMNS)
        .agg(count("*").alias("reports"))
    )
    return cleaning.normalize_places(counts_df)


def clean_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the raw reports, write the result and log the input, output and dropped row counts."""
    raw_df = read_reports(spark, data_dir)
    schema = {"report_id": "bigint", **CLEANED_SCHEMA}
    table = Warehouse(spark, warehouse_dir).table("cleaned_reports", schema)
    output_count = table.replace(clean(raw_df))
    input_count = read_table(spark, data_dir, "raw_reports").count()
    log.info(
        "Cleaning read %d reports, kept %d and removed %d",
        input_count,
        output_count,
        input_count - output_count,
    )
    return table.read()


def cleaning_validation_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Report cleaning metrics: rows kept and dropped, duplicates, missing and negative values."""
    warehouse = Warehouse(spark, warehouse_dir)
    return store_validation_report(warehouse, read_reports(spark, data_dir), run)


def parse_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct period label with its parsed month, to help find unparseable labels."""
    labels_df = (
        read_table(spark, data_dir, "raw_reports")
        .filter("periode IS NOT NULL")
        .groupBy("periode")
        .agg(
            count("*").alias("reports"),
            F.min("ingestion_timestamp").alias("first_seen"),
        )
    )
    parsed_df = labels_df.withColumn("periode_date", cleaning.period_in("periode"))
    return parsed_df.withColumns(
        {"month_end": last_day("periode_date"), **calendar_parts("periode_date")}
    )


def normalize_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct normalized location hierarchies with their report and spelling counts."""
    return (
        count_location_spellings(read_table(spark, data_dir, "raw_reports"))
        .groupBy(*LOCATION_COLUMNS, "geo_id")
        .agg(F.sum("reports").alias("reports"), count("*").alias("spellings"))
    )
