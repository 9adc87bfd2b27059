"""Per-group operators that are robust to heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from vitalstar.sources.scratch import materialize

_SALT_BUCKETS = 4096
_CELLS_PER_TASK = 1_000_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key, ordered by ``order``, along with any group aggregates.

    Uses an aggregation instead of a window: partial aggregation keeps one candidate per key in
    each task before the shuffle, so no single task receives all the rows of a hot key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_row = F.max(struct(*order, *other_cols)).alias("_winner")
    # Grouping sorts by the keys. Names share long prefixes, so a leading hash halves the work.
    grouped_df = df.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(
        latest_row, *aggregates
    )
    return grouped_df.select("*", "_winner.*").drop("_hash", "_winner")


def most_frequent(value: str, count: str, among: Column | None = None) -> Column:
    """Return an aggregate for the mode of pre-counted values, breaking ties by smallest value."""
    candidate = struct(-col(count), col(value).alias("value"))
    return F.min(candidate if among is None else when(among, candidate))["value"]


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group totals to each row, like a window aggregate but salted to handle skew.

    Each total pairs ``F.min``, ``F.max`` or ``F.sum`` with the column to aggregate. Groups are
    salted by a hash of ``salt_by``, which should vary within each group. Only a group's partial
    aggregates are shuffled to a single task. Rows with a null key get null totals.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *[agg_func(column).alias(name) for name, (agg_func, column) in totals.items()]
    )
    group_window = Window.partitionBy(*keys)
    exprs = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in totals.items()
    }
    return salted_df.join(partial_df.withColumns(exprs), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def cube_with_distinct(
    df: DataFrame, dims: Sequence[str], sum_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Compute sums and the exact distinct count of ``id_col`` for every grouping set of ``dims``.

    The distinct count is returned as ``members``. ``rolled_up`` is a bitmask of the rolled-up
    dimensions, with the first dimension as the most significant bit. A plain ``cube`` would
    shuffle each row once per grouping set for the distinct count. Here each ID's cube cells are
    built within one partition, and only the cell totals are shuffled. The partition count is
    based on the number of exploded cells, which is many times the input size Spark sees.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    base_df = materialize(df.groupBy(id_col, *dims).agg(*sums), "finest-cells")
    num_tasks = base_df.count() * 2 ** len(dims) // _CELLS_PER_TASK + 1
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    base_df = base_df.repartition(max(num_tasks, parallelism), id_col)
    exploded_df = base_df.withColumn(
        "rolled_up", explode(lit(list(range(2 ** len(dims)))))
    )
    masked_dims = {
        dim: when(bit_get("rolled_up", lit(bit)) == 0, col(dim))
        for bit, dim in enumerate(reversed(dims))
    }
    per_id_df = (
        exploded_df.withColumns(masked_dims)
        .groupBy(id_col, "rolled_up", *dims)
        .agg(*sums)
    )
    return per_id_df.groupBy("rolled_up", *dims).agg(
        *sums, F.count(id_col).alias("members")
    )
