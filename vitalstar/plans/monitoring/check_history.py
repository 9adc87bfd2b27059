"""Trends in data quality check results over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_if,
    from_json,
    isnull,
    lit,
    try_sum,
    unix_date,
    when,
)

from vitalstar.functions.numbers import any_of, null_to_zero
from vitalstar.sources.tables import read_table

_COUNT_FIELDS = ("element_count", "unexpected_count")
_ENVELOPE_SCHEMA = (
    "document struct<result: struct<element_count: bigint, unexpected_count: bigint>>, "
    "closed boolean"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_with_envelope(json_col: Column) -> Column:
    """Parse JSON in an envelope whose trailing ``closed`` sentinel is set only if it all parses.

    On its own, ``from_json`` tolerates truncated documents and trailing text.
    """
    wrapped_json = concat(lit('{"document": '), json_col, lit(', "closed": true}'))
    return from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _is_single_json_value(json_col: Column) -> Column:
    """Check that no key-value pairs trail the JSON. They parse in the envelope but not an array."""
    wrapped_json = concat(lit('{"documents": ['), json_col, lit('], "closed": true}'))
    return from_json(wrapped_json, "closed boolean", _STRICT_JSON_OPTIONS)["closed"]


def quality_check_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each quality check by day, including counts parsed from its JSON results."""
    checks_df = read_table(spark, data_dir, "quality_checks").filter(
        "check_timestamp IS NOT NULL"
    )
    checks_df = checks_df.withColumn(
        "parsed", _parse_with_envelope(col("validation_result"))
    )
    count_cols = {name: col(f"parsed.document.result.{name}") for name in _COUNT_FIELDS}
    is_valid_json = col("parsed.closed") & _is_single_json_value(
        col("validation_result")
    )
    has_valid_counts = is_valid_json & ~any_of(map(isnull, count_cols.values()))
    check_date = col("check_timestamp").cast("date").alias("check_date")
    daily_df = checks_df.groupBy("check_name", check_date).agg(
        F.count("*").alias("checks"),
        count_if("check_passed").alias("passed"),
        count_if(~col("check_passed")).alias("failed"),
        count_if(has_valid_counts).alias("usable_results"),
        *[
            try_sum(null_to_zero(when(has_valid_counts, count))).alias(name)
            for name, count in count_cols.items()
        ],
        avg(col("check_passed").cast("int")).alias("pass_rate"),
    )
    check_window = Window.partitionBy("check_name").orderBy(unix_date("check_date"))
    previous_pass_rate = F.max("pass_rate").over(check_window.rangeBetween(-1, -1))
    return daily_df.withColumn("previous_pass_rate", previous_pass_rate)
