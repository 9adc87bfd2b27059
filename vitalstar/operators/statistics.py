"""Multi-column statistics in long format, with one row per column."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    get,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from vitalstar.functions.numbers import finite_or_null, total
from vitalstar.operators.columns import named
from vitalstar.schema import quoted
from vitalstar.sources.scratch import materialize
from vitalstar.sources.tables import literal_rows

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")

# A KLL sketch of this size has a standard error in rank of about 0.0001.
_SKETCH_SIZE = 16_384
_MERGE_BUCKETS = 1024


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row of aggregates per ``column_name`` in a single pass, even for empty input.

    Aggregates are SQL templates with ``{0}`` as the column placeholder. Parsing hundreds of them
    from one SQL string is much faster than building them through individual API calls.
    """
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in aggregates.items())
    structs = ", ".join(f"struct({fields.format(quoted(name))})" for name in columns)
    exploded_df = df.selectExpr(f"array({structs}) AS figures").select(
        posexplode("figures")
    )
    return exploded_df.select(
        get(lit(list(columns)), "pos").alias("column_name"), "col.*"
    )


def lookup_by_column_name(values: Mapping[str, Any]) -> Column:
    """Return an expression that looks up each row's ``column_name`` in ``values``."""
    lookup = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return lookup[col("column_name")]


def value_counts(
    df: DataFrame, columns: Sequence[str], value_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` per ``column_name``, including nulls.

    Partial aggregation reduces a skewed value to one row per task before the shuffle. Without
    ``by``, every column appears in the result, with a null count that may be zero.
    """
    casts = [
        f"CAST({quoted(name)} AS {value_type}) AS {quoted(name)}" for name in columns
    ]
    long_df = df.selectExpr(*by, *casts).unpivot(list(by), None, "column_name", "value")
    long_df = long_df.withColumn("occurrences", lit(1))
    if not by:
        schema = {"column_name": "string", "value": value_type, "occurrences": "int"}
        placeholder_rows = [{"column_name": name, "occurrences": 0} for name in columns]
        long_df = long_df.unionByName(
            literal_rows(df.sparkSession, placeholder_rows, schema)
        )
    return long_df.groupBy(*by, "column_name", "value").agg(
        F.sum("occurrences").alias("occurrences")
    )


def occurrences_where(condition: Column) -> Column:
    """Return an aggregate that sums ``occurrences`` over value counts matching ``condition``."""
    return total(when(condition, col("occurrences")))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of finite values per column.

    Spark's ``percentile`` collects all distinct values of a group in one task. Here the values
    stay range-partitioned across the cluster, and each is only assigned its position in the group.
    """
    group_cols = [*by, "column_name"]
    value = col("value")
    weight = col("occurrences")
    counts_df = value_counts(df, columns, "double", by).withColumn(
        "value", finite_or_null(value)
    )
    counts_df = counts_df.withColumn(
        "occurrences", when(value.isNotNull(), weight).otherwise(0)
    )
    size = F.max("size")
    sum_squares = F.sum(weight * F.pow(value - col("mean"), 2))
    return (
        _with_sorted_positions(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            size.alias("value_count"),
            F.max("mean").alias("mean"),
            when(size > 1, sqrt(try_divide(sum_squares, size - 1))).alias("std"),
            F.min(value).alias("min_value"),
            *[_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
            F.max(value).alias("max_value"),
        )
    )


def _with_sorted_positions(counts_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add each value's starting ``position`` in sort order, and its group's size and mean."""
    value = col("value")
    weight = col("occurrences")
    partitioned_df = counts_df.repartitionByRange(*group_cols, "value").withColumn(
        "slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "value-counts")
    partition_stats_df = materialized_df.groupBy(*group_cols, "slice").agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * value).alias("mass"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    group_window = Window.partitionBy(*group_cols)
    size = F.sum("weight").over(group_window)
    min_value = F.min("low").over(group_window)
    max_value = F.max("high")
    # Use a constant column's value as its mean to avoid floating-point rounding error.
    mean = when(min_value == max_value.over(group_window), min_value).otherwise(
        try_divide(F.sum("mass").over(group_window), size)
    )
    offset = F.sum("weight").over(group_window.orderBy("slice")) - col("weight")
    offsets_df = partition_stats_df.select(
        *group_cols, "slice", *named({"offset": offset, "size": size, "mean": mean})
    )
    partition_window = Window.partitionBy(*group_cols, "slice").orderBy("value")
    position = col("offset") + F.sum(weight).over(partition_window) - weight
    return _join_null_safe(
        materialized_df, offsets_df, [*group_cols, "slice"]
    ).withColumn("position", position)


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    renamed_df = right_df.withColumnsRenamed({key: f"_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return left_df.join(renamed_df, join_conditions).drop(*[f"_{key}" for key in keys])


def _quantile(fraction: float) -> Column:
    """Return an aggregate that linearly interpolates at sorted position ``fraction * (n - 1)``."""
    target_rank = (col("size") - 1) * fraction
    lower, upper = (
        F.max(when(col("position") <= rank, col("value")))
        for rank in (floor(target_rank), ceil(target_rank))
    )
    return lower + (upper - lower) * F.max(target_rank - floor(target_rank))


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` of each percentile per column, within a rank error of 0.001.

    Uses a single pass with bounded-size KLL sketches. The sketches are merged in two stages so
    that no single task receives the sketches of all other tasks.
    """
    sketches = {
        name: kll_sketch_agg_double(col(quoted(name)).cast("double"), _SKETCH_SIZE)
        for name in columns
    }
    bucket = pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
    buckets_df = df.withColumn("_lane", bucket).groupBy("_lane").agg(*named(sketches))
    merged_df = aggregate_per_column(
        buckets_df, columns, sketch=f"kll_merge_agg_double({{0}}, {_SKETCH_SIZE})"
    )
    count = kll_sketch_get_n_double("sketch")
    fractions = lit([percent / 100 for percent in percents])
    estimates = when(count > 0, kll_sketch_get_quantile_double("sketch", fractions))
    estimates_df = merged_df.select(
        "column_name", count.alias("value_count"), estimates.alias("estimates")
    )
    exploded_df = estimates_df.select(
        "*", posexplode(lit(list(percents))).alias("index", "percent")
    )
    estimate = get("estimates", "index").alias("estimate")
    return exploded_df.select("column_name", "percent", "value_count", estimate)
