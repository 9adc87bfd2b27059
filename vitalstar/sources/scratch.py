"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalstar.session import is_local

# Parquet v2 uses delta encoding, which stores sorted numbers and strings compactly.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalstar-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder in shared storage."""
    root = _shared_folder(spark).rstrip("/")
    return f"{root}/vitalstar-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, *, compact: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for later joins. ``compact`` trades a little time for smaller files.
    """
    spark = df.sparkSession
    folder = new_folder(spark, prefix)
    df.write.options(**(_COMPRESSION_OPTIONS if compact else {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
