"""Distributed spreadsheet reader.

A deliveries table holds one file per row. Tasks only parse the cells of their own files; casting,
validation and aggregation are left to Spark. A compressed sheet is not splittable, so each task
holds one sheet in memory at a time, as compact Arrow columns.
"""

import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from xml.etree.ElementTree import ParseError

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add, unix_micros, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vitalstar.functions import headers
from vitalstar.sources import files, xls, xlsx
from vitalstar.sources.tables import find_table, read_table

# Pickle the parser modules by value so that executors do not need the package installed.
for _module in (headers, xls, xlsx, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# Spark file source options for discovering spreadsheets recursively.
SPREADSHEET_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{xls,xlsx,XLS,XLSX}",
}
# Feed number of each deliveries table. Used as a tiebreaker: the higher feed's row counts as newer.
FEEDS = {"report_workbooks": 0, "next_day_workbooks": 0, "legacy_workbooks": 1}

_RECORD_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "num_rows": pa.int64(),
        "headers": pa.list_(
            pa.struct(
                {"column_no": pa.int32(), "header": pa.string(), "name": pa.string()}
            )
        ),
        "row_no": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
    }
)
_CELL_SCHEMA = pa.schema(
    {
        "row_no": pa.int32(),
        "column_no": pa.int32(),
        "text": pa.string(),
        "numeric": pa.bool_(),
    }
)
_CELLS_PER_BATCH = 1 << 16
_RECORDS_PER_BATCH = 2048
# Exceptions the parsers raise on truncated, encrypted or unsupported files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_deliveries(
    spark: SparkSession, source: str, tables: Sequence[str] = ("report_workbooks",)
) -> DataFrame:
    """Read input files as ``feed``, ``file_id``, ``source_file``, ``received_at``, ``workbook``.

    ``source`` is a folder with at least one of the ``tables``, or a spreadsheet file, a folder of
    spreadsheets or a glob pattern. ``stored_in`` is the physical file containing a delivery's
    bytes. Filtering on it lets Spark prune all other files.
    """
    is_folder = files.is_folder(spark, source)
    existing_tables = [
        name
        for name in tables
        if is_folder and find_table(spark, source, name) is not None
    ]
    if not existing_tables:
        return _read_spreadsheet_files(spark, source)
    stored_in = col("_metadata.file_path").alias("stored_in")
    feed_dfs = [
        read_table(spark, source, name).select(
            "*", stored_in, lit(FEEDS[name]).alias("feed")
        )
        for name in existing_tables
    ]
    return _repartition_if_needed(reduce(DataFrame.unionByName, feed_dfs))


def _repartition_if_needed(deliveries_df: DataFrame) -> DataFrame:
    """Repartition across all cores unless there are already many partitions per core.

    One row group can contain thousands of workbooks and is always read by a single task.
    Shuffling them costs about 1% as much as parsing them.
    """
    parallelism = deliveries_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = deliveries_df.rdd.getNumPartitions()
    if num_partitions >= 8 * parallelism:
        return deliveries_df
    return deliveries_df.repartition(max(parallelism, 3 * num_partitions), "file_id")


def _read_spreadsheet_files(spark: SparkSession, source: str) -> DataFrame:
    if not files.count(spark, source):
        raise FileNotFoundError(f"The source {source} does not exist")
    files_df = (
        spark.read.format("binaryFile").options(**SPREADSHEET_READ_OPTIONS).load(source)
    )
    if files_df.select("path").isEmpty():
        raise FileNotFoundError(f"The source {source} holds no workbooks")
    return to_deliveries(files_df)


def to_deliveries(files_df: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to deliveries, keyed by path and modification time."""
    epoch_micros = unix_micros("modificationTime")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("source_file"),
        timestamp_add("MICROSECOND", epoch_micros, epoch).alias("received_at"),
        col("content").alias("workbook"),
        col("_metadata.file_path").alias("stored_in"),
        lit(0).alias("feed"),
    )


def read_sheets(
    deliveries_df: DataFrame,
    wanted: Sequence[str] | None = None,
    *,
    legacy: bool = False,
) -> DataFrame:
    """Parse the first sheet of each ``workbook``, passing the other columns through.

    Each file yields one summary record with a null ``row_no``, containing either ``headers`` and
    ``num_rows`` or the ``error`` that made the file unreadable. Each data row then yields a record
    with its cells' ``texts`` and ``numeric`` flags, one element per header.

    If ``wanted`` is given, there is one element per requested header instead, from the leftmost
    column with a matching name. If it is empty, data rows are only counted. Set ``legacy`` to
    also read binary .xls files.
    """
    passthrough_schema = deliveries_df.drop("workbook").schema
    selected_names = None if wanted is None else headers.column_names(wanted)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheet_batches = (
                records.append_column("delivery", pa.repeat(index, len(records)))
                for index, content in enumerate(batch["workbook"])
                for records in _sheet_records(content.as_py(), selected_names, legacy)
            )
            for records in _coalesce_batches(sheet_batches):
                passthrough = batch.drop_columns("workbook").take(records["delivery"])
                columns = passthrough.columns + records.columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough.column_names + _RECORD_SCHEMA.names
                )

    return deliveries_df.mapInArrow(
        parse_workbooks,
        StructType([*passthrough_schema, *from_arrow_schema(_RECORD_SCHEMA)]),
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches to reduce per-batch overhead."""
    buffer, num_records = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_records := num_records + len(batch)) >= _RECORDS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, num_records = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_first_sheet(content: bytes | None, legacy: bool) -> pa.Table:
    """Return the cells sorted by row and column. Duplicate addresses keep their file order."""
    if not content:
        raise ValueError("the file is empty")
    reader = xls.cells if legacy and content.startswith(xls.SIGNATURE) else xlsx.cells
    chunks = batched(reader(content), _CELLS_PER_BATCH)
    batches = [
        pa.record_batch(list(zip(*chunk)), schema=_CELL_SCHEMA) for chunk in chunks
    ]
    cells = pa.Table.from_batches(batches, _CELL_SCHEMA)
    if any((cells[name].to_numpy() < 1).any() for name in ("row_no", "column_no")):
        raise ValueError("a cell has no valid address")
    return cells.sort_by([("row_no", "ascending"), ("column_no", "ascending")])


def _sheet_records(
    content: bytes | None, selected_names: list[str] | None, legacy: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one file's records. Parsing is eager, so a corrupt file yields only an error record."""
    try:
        cells = _read_first_sheet(content, legacy)
    except _CORRUPT_FILE_ERRORS as exc:
        yield pa.RecordBatch.from_pylist(
            [{"error": f"{type(exc).__name__}: {exc}"}], _RECORD_SCHEMA
        )
        return
    row_offsets = np.flatnonzero(
        np.diff(cells["row_no"].to_numpy(), prepend=1, append=0)
    )
    raw_headers = {
        cell["column_no"]: cell["text"] for cell in cells[: row_offsets[0]].to_pylist()
    }
    names = headers.column_names(raw_headers.values())
    header_entries = list(zip(raw_headers, raw_headers.values(), names))
    summary = {
        "num_rows": len(row_offsets) - 1,
        "headers": header_entries,
        "texts": [],
        "numeric": [],
    }
    yield pa.RecordBatch.from_pylist([summary], _RECORD_SCHEMA)
    if selected_names == []:
        return
    column_by_name = dict(zip(names, raw_headers))
    columns = [
        column_by_name.get(name)
        for name in (names if selected_names is None else selected_names)
    ]
    rows_per_batch = _CELLS_PER_BATCH // (len(columns) + 1) + 1
    for start in range(0, len(row_offsets) - 1, rows_per_batch):
        bounds = row_offsets[start : start + rows_per_batch + 1]
        yield _row_records(cells[bounds[0] : bounds[-1]], columns)


def _row_records(cells: pa.Table, columns: list[int | None]) -> pa.RecordBatch:
    """Pivot cells into one record per row, with one list element per requested column."""
    row_numbers, row_indices = np.unique(
        cells["row_no"].to_numpy(), return_inverse=True
    )
    column_indices = pc.index_in(cells["column_no"], pa.array(columns, pa.int32()))
    # Cells from unselected columns map to an extra trailing column, which is then dropped.
    grid = np.full((len(row_numbers), len(columns) + 1), -1)
    grid[row_indices, column_indices.fill_null(len(columns)).to_numpy()] = np.arange(
        len(cells)
    )
    cell_indices = grid[:, :-1].ravel()
    selected_cells = cells.take(pa.array(cell_indices, mask=cell_indices < 0))
    offsets = np.arange(len(row_numbers) + 1, dtype=np.int32) * len(columns)
    values = selected_cells["text"], selected_cells["numeric"].fill_null(False)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks()) for column in values
    ]
    nulls = [None] * len(row_numbers)
    empty_headers = [[]] * len(row_numbers)
    return pa.record_batch(
        [nulls, nulls, empty_headers, row_numbers, *list_arrays], schema=_RECORD_SCHEMA
    )
