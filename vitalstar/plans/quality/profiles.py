"""Data profiling of the raw and cleaned reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, get

from vitalstar.functions.numbers import (
    finite_or_null,
    is_whole_number,
    to_number,
    total,
)
from vitalstar.operators.cleaning import parse_numeric_array
from vitalstar.operators.columns import named, replace_nans_with_null
from vitalstar.operators.groups import most_frequent
from vitalstar.operators.profile import domains, profile, quality_score
from vitalstar.operators.statistics import (
    approximate_quantiles,
    describe,
    occurrences_where,
    value_counts,
)
from vitalstar.plans.layers.cleaned import clean
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import (
    CLEANED_SCHEMA,
    COUNT_COLUMNS,
    FACILITY,
    MEASURES,
    PROPORTIONS,
    SOURCE_SCHEMA,
)
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.tables import read_reports, read_table

# A load must score above PASSING_SCORE and retain at least PASSING_RETENTION of its valid rows.
PASSING_SCORE = 0.8
PASSING_RETENTION = 0.95


def raw_profile_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Profile the raw source columns: missing values, duplicate rows and exact statistics."""
    profile_df = profile(read_reports(spark, data_dir).select(*SOURCE_SCHEMA))
    return Warehouse(spark, warehouse_dir).log("raw_profiles", profile_df, run)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each cleaned measure by region."""
    return describe(clean(read_reports(spark, data_dir)), MEASURES, by=["region"])


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles for each raw measure, ignoring non-numeric values."""
    parsed_df = read_reports(spark, data_dir).withColumn(
        "numbers", parse_numeric_array(COUNT_COLUMNS)
    )
    measure_exprs = {
        name: get("numbers", position) for position, name in enumerate(COUNT_COLUMNS)
    }
    measure_exprs |= {name: finite_or_null(col(name)) for name in PROPORTIONS}
    measures_df = parsed_df.select(*named(measure_exprs))
    return approximate_quantiles(measures_df, MEASURES, percents=(25, 50, 75, 95, 99))


def domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: cardinality, most frequent value and value length."""
    string_cols = [name for name, dtype in SOURCE_SCHEMA.items() if dtype == "string"]
    return domains(read_table(spark, data_dir, "raw_reports"), string_cols)


def counter_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values silently coerced to zero per count column, with the most common invalid string."""
    counts_df = value_counts(
        read_table(spark, data_dir, "raw_reports"), COUNT_COLUMNS, "string"
    )
    raw_value = col("value")
    parsed_value = col("number")
    is_invalid = raw_value.isNotNull() & parsed_value.isNull()
    return (
        counts_df.withColumn("number", to_number(raw_value))
        .groupBy("column_name")
        .agg(
            occurrences_where(raw_value.isNull()).alias("null_cells"),
            occurrences_where(parsed_value.isNotNull()).alias("number_cells"),
            occurrences_where(is_invalid).alias("bad_cells"),
            occurrences_where(parsed_value < 0).alias("negative_cells"),
            occurrences_where(~is_whole_number(parsed_value)).alias("fraction_cells"),
            total(parsed_value * col("occurrences")).alias("coerced_sum"),
            most_frequent("value", "occurrences", among=is_invalid).alias(
                "top_bad_text"
            ),
        )
    )


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports that were sent more than once with identical content."""
    return (
        replace_nans_with_null(read_reports(spark, data_dir))
        .groupBy(*SOURCE_SCHEMA)
        .agg(
            F.min("report_id").alias("first_report_id"),
            F.max("report_id").alias("last_report_id"),
            count("*").alias("copies"),
            countDistinct("source_file").alias("source_files"),
        )
        .filter("copies > 1")
        .select("first_report_id", "last_report_id", FACILITY, "copies", "source_files")
    )


def overall_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a load on completeness, validity and uniqueness, and check its row retention."""
    cleaned_df = clean(read_reports(spark, data_dir)).select(*CLEANED_SCHEMA)
    scores_df = quality_score(
        read_table(spark, data_dir, "raw_reports"), cleaned_df, ["pays", "region"]
    )
    pass_flags = {
        "score_passed": col("quality_score") > PASSING_SCORE,
        "retention_passed": col("retention") >= PASSING_RETENTION,
    }
    return scores_df.withColumns(pass_flags).fillna(False, list(pass_flags))
