"""Small-file I/O and listings through the Hadoop FileSystem API (HDFS, object store, local)."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    return len(_glob_status(spark, pattern))


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the paths matching a glob pattern, recursively."""
    fs, _ = _resolve_hadoop_path(spark, pattern)
    summaries = (
        fs.getContentSummary(status.getPath())
        for status in _glob_status(spark, pattern)
    )
    return sum(summary.getLength() for summary in summaries)


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file's size and modification time, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}@{status.getModificationTime()}"


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
    folder = path.rpartition("/")[0]
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has already created {path}")


def get_or_create_json(
    spark: SparkSession, path: str, compute: Callable[[], Any]
) -> Any:
    """Read a JSON file, first creating it from ``compute()`` if it does not exist."""
    if not exists(spark, path):
        create_json(spark, path, compute())
    return read_json(spark, path)
