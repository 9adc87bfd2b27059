"""Read tables by name from a data folder or a warehouse."""

from collections.abc import Iterable, Mapping
from pathlib import PurePosixPath
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalstar.schema import TABLE_SCHEMAS, SchemaDict, to_ddl
from vitalstar.sources import files
from vitalstar.sources.store import VERSIONS_DIR, read_published

# Metadata file that records the folder a warehouse was seeded from.
ORIGIN_FILE = "_origin.json"


def read_origin(spark: SparkSession, folder: str) -> str | None:
    """Return the folder that a warehouse was seeded from, if any."""
    path = f"{folder}/{ORIGIN_FILE}"
    return files.read_json(spark, path)["folder"] if files.exists(spark, path) else None


def find_table(
    spark: SparkSession, folder: str, name: str, *, declared: bool = True
) -> DataFrame | None:
    """Like :func:`read_table`, but return None if the table does not exist."""
    parquet_path = f"{folder}/{name}.parquet"
    published_df = read_published(spark, f"{folder}/{name}")
    if published_df is not None:
        return published_df
    if files.exists(spark, parquet_path):
        reader = (
            spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
            if declared and name in TABLE_SCHEMAS
            else spark.read
        )
        return reader.parquet(parquet_path)
    origin = read_origin(spark, folder)
    return find_table(spark, origin, name, declared=declared) if origin else None


def read_table(
    spark: SparkSession, folder: str, name: str, *, declared: bool = True
) -> DataFrame:
    """Read a warehouse table, or ``<name>.parquet`` from a data folder.

    Tables that a warehouse has not written fall back to its origin folder. Plain Parquet is
    read with its declared schema, or with an inferred schema if ``declared`` is false.
    """
    df = find_table(spark, folder, name, declared=declared)
    if df is None:
        raise FileNotFoundError(f"There is no table {name} in {folder}")
    return df


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """List the tables that :func:`read_table` can read from a data folder or a warehouse."""
    published_names = [
        path.split("/")[-2] for path in files.glob(spark, f"{folder}/*/{VERSIONS_DIR}")
    ]
    parquet_names = [
        PurePosixPath(path).stem for path in files.glob(spark, f"{folder}/*.parquet")
    ]
    origin = read_origin(spark, folder)
    return sorted(
        {
            *published_names,
            *parquet_names,
            *(table_names(spark, origin) if origin else ()),
        }
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition an under-partitioned input across all cores before expensive per-row work.

    An input with enough partitions to keep the cluster busy is returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, partition_key)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw reports, repartitioning if needed to parallelize cleaning."""
    return spread(read_table(spark, folder, "raw_reports"), "report_id")


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], column_types: SchemaDict
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding Python workers. Missing values become null."""
    schema = StructType.fromDDL(to_ddl(column_types))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
