"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and becomes visible only once it is listed in the next version, a
small numbered JSON manifest. Readers therefore never see partial writes, a job can rewrite a table
it is reading, and no file is ever overwritten or deleted. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from vitalstar.schema import SchemaDict, to_ddl, quoted
from vitalstar.sources import files

VERSIONS_DIR = "_versions"
# Struct column holding the rows that append_divided routes to the side output table.
SIDE_OUTPUT = "set_aside"

_WRITE_ID = "write_id"
_SEED_BATCH = "(seed)"
_CODEC = "zstd"


@dataclass
class _Version:
    """Table manifest that maps each partition or batch to its data folder."""

    number: int = 0
    layout: SchemaDict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    greatest: dict[str, int] = field(default_factory=dict)
    basis: dict[str, str] = field(default_factory=dict)


def _version_file(path: str, version_number: int) -> str:
    return f"{path}/{VERSIONS_DIR}/{version_number:010d}.json"


def _find_latest_version(spark: SparkSession, path: str) -> _Version:
    """Find the latest version by exponential search. Relies on contiguous version numbers."""

    def is_missing(version_number: int) -> bool:
        return not files.exists(spark, _version_file(path, version_number))

    bound = 1
    while not is_missing(bound):
        bound *= 2
    latest = bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_missing) - 1
    return (
        _Version(**files.read_json(spark, _version_file(path, latest)))
        if latest
        else _Version()
    )


def _scan(
    spark: SparkSession, path: str, schema: SchemaDict, folders: Iterable[str]
) -> DataFrame:
    paths = tuple(f"{path}/{folder}" for folder in folders)
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
        ]
        return spark.range(0).selectExpr(*null_exprs)
    df = _read_with_cached_listing(
        spark, path, to_ddl({**schema, _WRITE_ID: "string"}), paths
    )
    return df.selectExpr(*map(quoted, schema))


@lru_cache(maxsize=16)
def _read_with_cached_listing(
    spark: SparkSession, base: str, schema: str, paths: tuple[str, ...]
) -> DataFrame:
    """Read Parquet folders. They are immutable, so load steps can share a cached file listing."""
    return spark.read.schema(schema).option("basePath", base).parquet(*paths)


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest version of the table at ``path``, or return None if it does not exist."""
    version = _find_latest_version(spark, path)
    if not version.number:
        return None
    return _scan(spark, path, version.layout, version.folders.values())


def published_files(spark: SparkSession, path: str) -> tuple[str, SchemaDict] | None:
    """Return a glob for the table's current folders and its schema, or None if it has no folders."""
    version = _find_latest_version(spark, path)
    if not version.folders:
        return None
    return f"{path}/{{{','.join(version.folders.values())}}}", version.layout


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders from superseded or aborted writes. Delete them only while no job is running."""
    referenced = {
        folder.split("/")[0]
        for folder in _find_latest_version(spark, path).folders.values()
    }
    all_folders = files.glob(spark, f"{path}/{_WRITE_ID}=*")
    return [
        folder for folder in all_folders if folder.rpartition("/")[2] not in referenced
    ]


@dataclass(frozen=True)
class _VersionedTable:
    """Base class for :class:`Table` and :class:`BatchTable`.

    ``seed`` optionally supplies the table's contents until its first write. The maximum of each of
    the ``key_columns`` is recorded on write, so new keys can be assigned without a scan.
    ``generated`` columns are derived from other columns, in order, after the write's shuffle.
    """

    spark: SparkSession
    path: str
    layout: SchemaDict
    partition_by: tuple[str, ...] = ()
    key_columns: tuple[str, ...] = ()
    seed: Callable[[], DataFrame | None] = lambda: None
    generated: Mapping[str, Column] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has a committed version or seed data."""
        return self.has_own_copy() or self.seed() is not None

    def has_own_copy(self) -> bool:
        """Return whether the table has a committed version and so no longer reads its seed."""
        return files.exists(self.spark, _version_file(self.path, 1))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Version())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        version = self._version()
        seed_df = self._unwritten_seed(version)
        return self._scan(*version.folders.values()) if seed_df is None else seed_df

    def greatest(self, key_column: str) -> int:
        """Return the high-water mark of a key column: its all-time maximum, and at least zero."""
        version = self._version()
        seed_df = self._unwritten_seed(version)
        if seed_df is None:
            return version.greatest.get(key_column, 0)
        return max(seed_df.agg(F.max(key_column)).first()[0] or 0, 0)

    def folders(self) -> dict[str, str]:
        """Map each partition or batch to its folder, which changes on every rewrite."""
        return self._version().folders

    def regenerate(self, df: DataFrame) -> DataFrame:
        """Recompute the generated columns so that upstream shuffles can omit them."""
        for name, expr in self.generated.items():
            df = df.withColumn(name, expr)
        return df

    def _version(self) -> _Version:
        return _find_latest_version(self.spark, self.path)

    def _unwritten_seed(self, version: _Version) -> DataFrame | None:
        return None if version.number else self.seed()

    def _scan(self, *folders: str) -> DataFrame:
        return _scan(self.spark, self.path, self.layout, folders)

    def _casts(self) -> list[str]:
        return [
            f"CAST({quoted(c)} AS {dtype}) AS {quoted(c)}"
            for c, dtype in self.layout.items()
        ]

    def _write(
        self, df: DataFrame, version: _Version, arranged: bool = False
    ) -> tuple[str, int]:
        """Write to a new folder, update key maxima in ``version``; return (folder, row count)."""
        df = df.selectExpr(*self._casts())
        if self.partition_by and not arranged:
            # Unlike a repartition, a rebalance splits a skewed month across tasks.
            df = df.hint("rebalance", *self.partition_by)
        observation = Observation()
        max_exprs = [F.max(name).alias(name) for name in self.key_columns]
        df = self.regenerate(df).observe(
            observation, count("*").alias("row_count"), *max_exprs
        )
        folder = f"{_WRITE_ID}={uuid.uuid4().hex}"
        writer = df.write.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{folder}", compression=_CODEC)
        metrics = observation.get
        for name in self.key_columns:
            version.greatest[name] = max(
                version.greatest.get(name, 0), metrics[name] or 0
            )
        return folder, metrics["row_count"]

    def _publish(self, version: _Version) -> None:
        next_number = version.number + 1
        manifest = {**asdict(version), "number": next_number, "layout": self.layout}
        files.create_json(self.spark, _version_file(self.path, next_number), manifest)


class Table(_VersionedTable):
    """Versioned table that supports full and partition-level overwrites."""

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        lineage: dict[str, str] | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the row count.

        ``check`` validates the written rows before commit. If it raises, the table is unchanged.
        ``lineage`` records the inputs that the rows were computed from.
        """
        version = self._version()
        folder, row_count = self._write(df, version)
        if check:
            check(self._scan(folder))
        version.folders, version.basis = self._partitions(folder), lineage or {}
        self._publish(version)
        return row_count

    def basis(self) -> dict[str, str]:
        """Return the lineage metadata recorded by the last :meth:`replace`."""
        return self._version().basis

    def merge_into(
        self,
        partition_filter: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        *,
        removes: bool = False,
        arranged: bool = False,
    ) -> None:
        """Rewrite the partitions matching ``partition_filter``, leaving the others untouched.

        ``merge_fn`` receives their rows and returns them updated, plus any new rows for the same
        partitions. Set ``removes`` if it deletes rows, so that emptied partitions are dropped. A
        table still backed by its seed passes all rows, which materializes the seed. Set
        ``arranged`` to skip the write's shuffle if the result is already clustered by partition.
        """
        version = self._version()
        existing_df = self._unwritten_seed(version)
        if existing_df is None:
            existing_df = self._scan(*version.folders.values()).filter(partition_filter)
            for row in (
                existing_df.select(*self.partition_by).distinct().collect()
                if removes
                else ()
            ):
                del version.folders[
                    "".join(f"/{name}={row[name]}" for name in self.partition_by)
                ]
        folder, _ = self._write(merge_fn(existing_df), version, arranged)
        version.folders.update(self._partitions(folder))
        self._publish(version)

    def _partitions(self, folder: str) -> dict[str, str]:
        pattern = "".join(f"/{name}=*" for name in self.partition_by)
        paths = files.glob(self.spark, f"{self.path}/{folder}{pattern}")
        partitions = [path.partition(folder)[2] for path in paths]
        return {partition: folder + partition for partition in partitions}


class BatchTable(_VersionedTable):
    """Versioned table with idempotent appends, keyed by batch ID."""

    def append(self, df: DataFrame, batch_id: str) -> int:
        """Append a batch unless it is already committed. Return the stored batch's row count."""
        folder = self._version().folders.get(batch_id)
        return (
            self._scan(folder).count() if folder else self.replace_batch(df, batch_id)
        )

    def append_divided(
        self, df: DataFrame, batch_id: str, side_table: Self
    ) -> tuple[int, int]:
        """Idempotently split a batch across two tables in one pass. Return both row counts.

        Where the ``SIDE_OUTPUT`` struct is not null, its fields go to ``side_table`` instead.
        """
        version = self._version()
        if batch_id in version.folders:
            return (
                self.read_batch(batch_id).count(),
                side_table.read_batch(batch_id).count(),
            )
        main_id = uuid.uuid4().hex
        side_id = uuid.uuid4().hex
        observation = Observation()
        route_expr = (
            f"IF({SIDE_OUTPUT} IS NULL, '{main_id}', '{side_id}') AS {_WRITE_ID}"
        )
        partition_columns = (_WRITE_ID, *self.partition_by)
        routed_df = df.selectExpr(*self._casts(), SIDE_OUTPUT, route_expr).hint(
            "rebalance", *partition_columns
        )
        routed_df = routed_df.observe(
            observation, count_if(isnull(SIDE_OUTPUT)).alias("kept")
        )
        writer = (
            self.regenerate(routed_df)
            .write.mode("append")
            .partitionBy(*partition_columns)
        )
        writer.parquet(self.path, compression=_CODEC)

        candidates = [f"{_WRITE_ID}={side_id}"]
        side_folders = [
            folder
            for folder in candidates
            if files.exists(self.spark, f"{self.path}/{folder}")
        ]
        side_df = _scan(
            self.spark,
            self.path,
            {SIDE_OUTPUT: f"struct<{to_ddl(side_table.layout)}>"},
            side_folders,
        )
        side_count = side_table.append(side_df.select(f"{SIDE_OUTPUT}.*"), batch_id)
        if not observation.get["kept"]:
            return self.replace_batch(self._scan(), batch_id), side_count
        version.folders[batch_id] = f"{_WRITE_ID}={main_id}"
        self._publish(version)
        return observation.get["kept"], side_count

    def replace_batch(self, df: DataFrame, batch_id: str) -> int:
        """Write a batch, replacing any existing one with the same ID, and return its row count."""
        version = self._version()
        seed_df = self._unwritten_seed(version)
        if seed_df is not None:
            version.folders[_SEED_BATCH], _ = self._write(seed_df, version)
        version.folders[batch_id], row_count = self._write(df, version)
        self._publish(version)
        return row_count

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read a single committed batch."""
        return self._scan(self._version().folders[batch_id])
