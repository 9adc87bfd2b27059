"""Store a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

A dataset is a directory whose partitions ``blocks/part=0``, ``part=1`` and so on cover consecutive
document id ranges. Each Parquet row holds one independent :mod:`vitalstar.llm.rans` block, along
with its document ids, document lengths and global token offset.
``manifest.json`` holds the frequency table shared by all blocks. It is written last, so its
presence marks the dataset as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    inline,
    xxhash64,
)

from vitalstar.llm.arrays import (
    to_binary_array,
    blocks,
    lengths_to_offsets,
    compress_ints,
    unpack,
)
from vitalstar.llm.corpus import broadcast_if_small, store, prepare_texts
from vitalstar.llm.rans import RansCodec, CorruptBlockError, normalize_frequencies
from vitalstar.llm.tokenizer import TokenEncoder
from vitalstar.sources import files

FORMAT = "interleaved-rans-1"

# These workers load only the tokenizer, so they have memory for larger blocks and a larger cache.
_TEXT_PER_BLOCK, _CACHE_BYTES = 4 << 20, 128 << 20
_BLOCK_INDEX_COLUMNS = ("first_doc_id", "last_doc_id", "start", "doc_ids", "lengths")
_BLOCK_SCHEMA = """part bigint, first_doc_id bigint, last_doc_id bigint, start bigint,
    doc_ids array<bigint>, lengths array<bigint>, checksum bigint, ids binary"""
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)


def write_token_files(
    documents: DataFrame,
    dataset_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write them as a new dataset.

    A null or empty text yields only the end id, and a document is never split across blocks. Rows
    with a null id are dropped, duplicate ids are resolved by keeping the greatest text, and other
    columns are ignored. Empty input produces a dataset with no blocks.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{dataset_dir}/blocks"):
        raise FileExistsError(f"{dataset_dir} already holds token files")
    encoder = TokenEncoder(spark, tokenizer_path, _CACHE_BYTES)
    token_blocks = store(
        _tokenize_in_order(prepare_texts(documents), encoder, end_id), "tokens"
    )
    counts = _count_token_ids(token_blocks, max(encoder.vocabulary_size, end_id + 1))
    frequencies = normalize_frequencies(counts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for batch in batches:
            encoded = [codec.encode(unpack(ids.as_py())) for ids in batch["ids"]]
            yield batch.drop_columns("ids").append_column(
                "ids", pa.array(encoded, pa.binary())
            )

    indexed = _with_global_offsets(token_blocks).select(
        "part", *_BLOCK_INDEX_COLUMNS, _block_index_checksum().alias("checksum"), "ids"
    )
    encoded = indexed.mapInArrow(encode, _BLOCK_SCHEMA).sortWithinPartitions(
        "part", "start"
    )
    encoded.write.partitionBy("part").parquet(f"{dataset_dir}/blocks")
    manifest = {
        "format": FORMAT,
        "tokens": int(counts.sum()),
        "blocks": token_blocks.count(),
        "end_id": end_id,
        "frequencies": frequencies.tolist(),
    }
    files.create_json(spark, f"{dataset_dir}/manifest.json", manifest)


def read_token_files(
    spark: SparkSession,
    dataset_dir: str,
    doc_id_range: tuple[int, int] = _FULL_ID_RANGE,
) -> DataFrame:
    """Decode a dataset, or an inclusive range of its document ids, and verify the checksums.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A missing or corrupt block raises an error.
    """
    manifest = files.read_json(spark, f"{dataset_dir}/manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{dataset_dir} has the unknown format {manifest['format']}")
    stored_blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{dataset_dir}/blocks")
    if stored_blocks.count() != manifest["blocks"]:
        raise CorruptBlockError(
            f"{dataset_dir} does not hold its {manifest['blocks']} blocks"
        )
    frequencies = np.array(manifest["frequencies"])
    min_id, max_id = doc_id_range

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for block in (row for batch in batches for row in batch.to_pylist()):
            if not block["intact"]:
                raise CorruptBlockError(
                    "The list of a token block's documents is damaged"
                )
            doc_ids = np.array(block["doc_ids"], np.int64)
            start = doc_ids.searchsorted(min_id)
            end = doc_ids.searchsorted(max_id, "right")
            offsets = lengths_to_offsets(block["lengths"])[start : max(start, end) + 1]
            token_ids = codec.decode(block["ids"], int(offsets[0]), int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )

    overlapping = stored_blocks.filter(
        (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
    )
    checked = overlapping.withColumn(
        "intact", _block_index_checksum() == col("checksum")
    )
    return checked.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_in_order(
    texts: DataFrame, encoder: TokenEncoder, end_id: int
) -> DataFrame:
    """Tokenize documents into id-ordered blocks, each with its token ``offset`` within ``part``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_offset = 0
        for block in blocks(batches, "text", limit=_TEXT_PER_BLOCK):
            token_ids, doc_offsets = encoder.encode_closed(block["text"], end_id)
            counts = np.bincount(token_ids)
            row = {
                "part": TaskContext.get().partitionId(),
                "offset": block_offset,
                "tokens": len(token_ids),
                "doc_ids": block["doc_id"].to_numpy(),
                "lengths": np.diff(doc_offsets),
                "used_ids": np.flatnonzero(counts),
                "uses": counts[counts > 0],
                "ids": compress_ints(token_ids),
            }
            yield pa.RecordBatch.from_pylist([row])
            block_offset += len(token_ids)

    schema = """part bigint, offset bigint, tokens bigint, doc_ids array<bigint>,
        lengths array<bigint>, used_ids array<bigint>, uses array<bigint>, ids binary"""
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_texts.mapInArrow(tokenize, schema)


def _count_token_ids(token_blocks: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count each token id in the corpus, collecting at most one row per id to the driver."""
    block_counts = token_blocks.select(inline(arrays_zip("used_ids", "uses")))
    counts = np.zeros(vocabulary_size, np.int64)
    for token_id, count in block_counts.groupBy("used_ids").sum("uses").collect():
        counts[token_id] = count
    return counts


def _with_global_offsets(token_blocks: DataFrame) -> DataFrame:
    """Add each block's global offset and id range. The running total has one row per partition."""
    partition_sizes = token_blocks.groupBy("part").agg(F.sum("tokens").alias("size"))
    preceding_tokens = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_offsets = broadcast_if_small(
        partition_sizes.select("part", preceding_tokens.alias("before")),
        partition_sizes.count(),
    )
    return token_blocks.join(partition_offsets, "part").withColumns(
        {
            "first_doc_id": array_min("doc_ids"),
            "last_doc_id": array_max("doc_ids"),
            "start": col("before") + col("offset"),
        }
    )


def _block_index_checksum() -> Column:
    return xxhash64(*_BLOCK_INDEX_COLUMNS)
