"""Row-level comparison of two DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from vitalstar.schema import quoted


def count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each distinct row in the two inputs, as ``copies_before`` and ``copies_after``.

    Columns are matched by name and comparison is null-safe. Both inputs share one shuffle.
    """
    combined = before.withColumn("_after", lit(False)).unionByName(
        after.withColumn("_after", lit(True))
    )
    return combined.groupBy(*map(quoted, before.columns)).agg(
        count_if(~col("_after")).alias("copies_before"),
        count_if("_after").alias("copies_after"),
    )


def dataset_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ; empty if the two inputs are equal."""
    return count_row_occurrences(before, after).filter("copies_before != copies_after")
