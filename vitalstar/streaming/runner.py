"""Helpers for reading tables as file streams and starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalstar.operators.merge import anti_join
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import TABLE_SCHEMAS, SchemaDict, to_ddl
from vitalstar.session import is_local, overridden
from vitalstar.sources import files
from vitalstar.sources.store import published_files
from vitalstar.sources.tables import read_origin, read_table
from vitalstar.sources.workbooks import SPREADSHEET_READ_OPTIONS, to_deliveries

# Maximum input bytes per micro-batch for each cluster core.
BATCH_BYTES_PER_CORE = 256 << 20

# Split even a small backlog into several batches, so an interruption loses only part of the work.
_BACKLOG_SHARE = 0.4
# By default Spark ignores a file that is a week older than the newest one it has seen.
_NO_MAX_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_or_schema: str | SchemaDict,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` using a table's declared schema or an explicit one.

    A micro-batch holds at most ``max_bytes``, or a single file if that file exceeds the limit.
    """
    reader = spark.readStream.schema(
        to_ddl(
            TABLE_SCHEMAS[table_or_schema]
            if isinstance(table_or_schema, str)
            else table_or_schema
        )
    )
    byte_limit = max_bytes or _max_batch_bytes(spark)
    return reader.options(**_NO_MAX_AGE_OPTIONS, maxBytesPerTrigger=byte_limit).parquet(
        path
    )


def _max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_delivery_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read spreadsheets moved into a directory as a stream of delivery records."""
    schema_ddl = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = spark.readStream.format("binaryFile").schema(schema_ddl)
    reader = reader.option("maxBytesPerTrigger", _max_batch_bytes(spark))
    return to_deliveries(
        reader.options(**SPREADSHEET_READ_OPTIONS, **_NO_MAX_AGE_OPTIONS).load(path)
    )


def arrivals(
    warehouse: Warehouse, data_dir: str, table_name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a table's current contents in micro-batches of at most ``max_bytes``.

    The next run processes exactly the rows added since this one.
    """
    spark = warehouse.spark
    path_glob, schema = _resolve_stream_source(warehouse, data_dir, table_name)
    backlog_batch_bytes = int(files.size(spark, path_glob) * _BACKLOG_SHARE) + 1
    return read_parquet_stream(
        spark,
        path_glob,
        schema,
        min(backlog_batch_bytes, max_bytes or _max_batch_bytes(spark)),
    )


def _resolve_stream_source(
    warehouse: Warehouse, data_dir: str, table_name: str
) -> tuple[str, SchemaDict]:
    """Return a table's source path and schema. Published batches and directories are read in place.

    A single file cannot be streamed. Whenever it changes, rows with a new id are appended
    to a landing table in the warehouse.
    """
    spark = warehouse.spark
    path = f"{data_dir}/{table_name}.parquet"
    schema = TABLE_SCHEMAS[table_name]
    if published_source := published_files(spark, f"{data_dir}/{table_name}"):
        return published_source
    if files.is_folder(spark, path):
        return path, schema
    is_file = files.exists(spark, path)
    if not is_file and (origin_dir := read_origin(spark, data_dir)):
        return _resolve_stream_source(warehouse, origin_dir, table_name)
    source_df = read_table(spark, data_dir, table_name)
    id_column = next(iter(schema))
    landing_table = warehouse.batches(f"_landing/{table_name}", schema)
    new_rows_df = anti_join(landing_table.read(), source_df, [id_column])
    repartitioned_df = new_rows_df.repartitionByRange(
        3 * spark.sparkContext.defaultParallelism, id_column
    )
    landing_table.append(
        repartitioned_df, files.file_fingerprint(spark, path) if is_file else "declared"
    )
    return published_files(spark, landing_table.path)


def _state_partitions(spark: SparkSession) -> dict[str, str]:
    """Use one shuffle partition per core in local mode, as each commits its own state stores."""
    sc = spark.sparkContext
    local_conf = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return local_conf if is_local(sc.master) else {}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    process_batch: Callable[[DataFrame, str], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch with a batch id that is stable across replays.

    The checkpoint is stored in the warehouse under ``query_name``, and restarts resume from it.
    The query triggers at an interval such as ``every="1 hour"``, or else runs until caught up.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, epoch_id: process_batch(
                batch_df, f"{query_name}_{epoch_id}"
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"_checkpoints/{query_name}"))
        .trigger(**trigger)
    )
    with overridden(warehouse.spark, _state_partitions(warehouse.spark)):
        return writer.start()
