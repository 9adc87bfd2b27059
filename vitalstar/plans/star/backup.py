"""Back up and restore the star schema using timestamped snapshots."""

import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from vitalstar.functions.numbers import total
from vitalstar.operators.columns import null_cells
from vitalstar.operators.constraints import require_no_violations
from vitalstar.operators.diff import count_row_occurrences
from vitalstar.operators.merge import union_all
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import STAR_TABLES, SchemaDict, to_ddl
from vitalstar.session import run_concurrently
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources import files
from vitalstar.sources.scratch import new_folder

# Holds every table's schema and is written last. A snapshot without it is incomplete.
_COMPLETION_MARKER = "_complete.json"


def _write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    write_tasks = [
        partial(df.write.parquet, f"{output_dir}/{name}.parquet")
        for name, df in tables.items()
    ]
    run_concurrently(spark, *write_tasks)


def _read_tables(
    spark: SparkSession, input_dir: str, schemas: Mapping[str, SchemaDict]
) -> dict[str, DataFrame]:
    return {
        name: spark.read.schema(to_ddl(schema)).parquet(f"{input_dir}/{name}.parquet")
        for name, schema in schemas.items()
    }


def back_up(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    backup_dir: str,
    snapshot_time: datetime,
) -> str:
    """Write the tables as one snapshot for ``snapshot_time`` and return its directory.

    Snapshot names sort by timestamp, then by attempt number.
    """
    path_prefix = f"{backup_dir}/{snapshot_time:%Y-%m-%dT%H%M%S}"
    attempt = files.count(spark, f"{path_prefix}-*") + 1
    snapshot_dir = f"{path_prefix}-{attempt:04d}-{uuid.uuid4().hex[:8]}"
    _write_tables(spark, tables, snapshot_dir)
    schemas = {name: dict(df.dtypes) for name, df in tables.items()}
    files.create_json(spark, f"{snapshot_dir}/{_COMPLETION_MARKER}", schemas)
    return snapshot_dir


def restore(
    spark: SparkSession, backup_dir: str, target_dir: str
) -> dict[str, DataFrame]:
    """Restore the latest complete snapshot to an empty directory, which can seed a warehouse."""
    markers = files.glob(spark, f"{backup_dir}/*/{_COMPLETION_MARKER}")
    if not markers:
        raise FileNotFoundError(f"There is no complete snapshot in {backup_dir}")
    if files.count(spark, f"{target_dir}/*"):
        raise FileExistsError(f"{target_dir} is not empty")
    schemas = files.read_json(spark, markers[-1])
    _write_tables(
        spark,
        _read_tables(
            spark, markers[-1].removesuffix(f"/{_COMPLETION_MARKER}"), schemas
        ),
        target_dir,
    )
    return _read_tables(spark, target_dir, schemas)


def _compare_tables(
    table_name: str, original_df: DataFrame, restored_df: DataFrame
) -> DataFrame:
    count_before = col("copies_before")
    count_after = col("copies_after")
    restored_key = when(count_after > 0, col(restored_df.columns[0]))
    return count_row_occurrences(original_df, restored_df).agg(
        lit(table_name).alias("table_name"),
        total(count_after).alias("row_count"),
        total(count_after * null_cells(restored_df.columns)).alias("null_cells"),
        F.min(restored_key).alias("min_key"),
        F.max(restored_key).alias("max_key"),
        total(when(count_before > count_after, count_before - count_after)).alias(
            "rows_lost"
        ),
        total(when(count_after > count_before, count_after - count_before)).alias(
            "rows_gained"
        ),
    )


def warehouse_backup_restore(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Back up the star schema, restore it to a scratch directory and verify that the copy matches."""
    warehouse = Warehouse(spark, warehouse_dir, origin=data_dir)
    originals = {name: warehouse.read(name) for name in STAR_TABLES}
    back_up(spark, originals, warehouse.path("backups"), run.time)
    restored = restore(spark, warehouse.path("backups"), new_folder(spark, "restored"))
    comparison_df = union_all(
        [_compare_tables(name, originals[name], restored[name]) for name in STAR_TABLES]
    )
    results_df = warehouse.log("backup_proofs", comparison_df, run)
    require_no_violations(
        results_df.filter("rows_lost > 0 OR rows_gained > 0"), "Restored tables differ"
    )
    return results_df
