"""DataFrame helpers shared by the corpus operators, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
)

from vitalstar.session import overridden
from vitalstar.sources.scratch import materialize

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 2_000_000

# Smaller tables may fit in one row group and would run as a single task unless repartitioned.
_BROADCAST_ROW_THRESHOLD = 20_000
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate by ``id_col``, keeping the row with the maximum ``content_col``.

    Rows with a null id are dropped, and small results are repartitioned across all cores. The ids
    are counted first to avoid shuffling a large table whose ids are already unique.
    """
    valid_df = df.filter(col(id_col).isNotNull())
    row_count, distinct_count = valid_df.agg(
        F.count("*"), count_distinct(id_col)
    ).first()
    if distinct_count < row_count:
        row = struct("*")
        max_row = max_by(row, struct(content_col, to_json(row))).alias("row")
        valid_df = (
            valid_df.groupBy(col(id_col).alias("key")).agg(max_row).select("row.*")
        )
    if distinct_count < _BROADCAST_ROW_THRESHOLD:
        return valid_df.repartition(get_parallelism(df), id_col)
    return valid_df


def prepare_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, then apply :func:`deduplicate_by_id`.

    Null texts are replaced with empty strings.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("bigint"), text, *extra_cols)
    )


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Return a filter for one fold, assigned by CRC-32 of ``doc_id`` cast to a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold_index


def store(df: DataFrame, label: str, *, compact: bool = False) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and clean up its shuffle files.

    This limits a multi-step job's executor disk usage to one step at a time. Arrow batches sent to
    Python workers are kept small during the write. ``compact`` trades some speed for smaller files.
    """
    with overridden(
        df.sparkSession,
        _STEP_SPARK_CONF | (_PARQUET_COMPRESSION_CONF if compact else {}),
    ):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``count`` is at most ``BROADCAST_ROWS``.

    ``count`` is the row count or an upper bound on it. Larger inputs use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if count <= BROADCAST_ROWS else df


def semi_join_documents(documents: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``selected_df``, broadcasting small id sets."""
    return documents.join(_materialize_ids(selected_df), "doc_id", "left_semi")


def anti_join_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``rejected_df``, preserving the input schema."""
    ids = _materialize_ids(rejected_df)
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def _materialize_ids(df: DataFrame) -> DataFrame:
    ids = store(df.select("doc_id").distinct(), "ids")
    return broadcast_if_small(ids, ids.count())
