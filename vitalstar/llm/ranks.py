"""Contiguous row numbering within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number

_MIN_BUCKETS = 256
_ROWS_PER_BUCKET = 500_000


def estimate_num_buckets(n_rows: int) -> int:
    """Return how many hash buckets to use so that each is small enough for one task to sort."""
    return max(_MIN_BUCKETS, -(-n_rows // _ROWS_PER_BUCKET))


def with_rank(
    df: DataFrame,
    group_col: str,
    hash_key: Column,
    max_group_size: int,
    *tiebreakers: str,
) -> DataFrame:
    """Add ``rank``, contiguous from 0 within each group, in an order determined by ``hash_key``.

    Each group is bucketed by the key. Rows are numbered within their bucket and offset by the sizes
    of the preceding buckets, so no task processes a whole group. The input is evaluated twice.
    """
    bucketed = df.withColumns(
        {
            "key": hash_key,
            "lane": pmod(hash_key, lit(estimate_num_buckets(max_group_size))),
        }
    )
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("lane"))
    sizes = bucketed.groupBy(group_col, "lane").count()
    offsets = sizes.select(
        group_col, "lane", (running_total - col("count")).alias("lane_start")
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(group_col, "lane").orderBy("key", *tiebreakers)
        )
        - 1
    )
    return (
        bucketed.withColumn("rank", local_rank)
        .join(offsets, [group_col, "lane"], "left")
        .withColumn("rank", col("lane_start") + col("rank"))
        .drop("key", "lane", "lane_start")
    )
