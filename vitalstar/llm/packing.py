"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing treats chunks of equal length as interchangeable, so it can run on their counts
(Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). Plan size depends
only on the capacity. Each chunk is then assigned a slot by its rank among chunks of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    xxhash64,
)

from vitalstar.llm.arrays import (
    to_binary_array,
    blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from vitalstar.llm.corpus import broadcast_if_small, store, prepare_texts
from vitalstar.llm.ranks import with_rank
from vitalstar.llm.tokenizer import TokenEncoder
from vitalstar.sources.tables import literal_rows


class SlotRange(NamedTuple):
    """Slots for chunks of one length, at the same offsets in consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than
    ``capacity``. A null or empty text yields one chunk containing just ``end_id``. Rows with a null
    id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    encoder = TokenEncoder(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            token_ids, doc_offsets = encoder.encode_closed(block["text"], end_id)
            extra_chunks, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            first_chunks = lengths_to_offsets(extra_chunks + 1)
            doc_idx = offsets_to_segment_ids(first_chunks)
            chunk_idx = np.arange(len(doc_idx)) - first_chunks[doc_idx]
            lengths = np.where(chunk_idx == 0, remainder[doc_idx] + 1, capacity)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths,
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return prepare_texts(documents).mapInArrow(chunk_batches, schema)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a histogram of chunk lengths and return the slot ranges.

    Identically filled sequences are tracked as one run of ``(free_space, first_seq, count)``. Each
    length adds at most three runs, regardless of how many chunks have that length.
    """
    plan: list[SlotRange] = []
    runs: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while (remaining := n_chunks - rank) > 0:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx < len(runs):
                free_space, first_seq, count = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq = n_sequences
                count = max(1, remaining // (capacity // length))
                n_sequences += count
            per_seq = min(free_space // length, remaining)
            n_used = min(count, remaining // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += n_used * per_seq
            if free_space > per_seq * length:
                insort(runs, (free_space - per_seq * length, first_seq, n_used))
            if count > n_used:
                insort(runs, (free_space, first_seq + n_used, count - n_used))
    return plan


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns are passed through, except that
    existing output columns are overwritten. Every row gets its own slot, including duplicates.
    Chunks of equal length are ordered by a hash of their id, independent of partitioning. Both
    outputs are null if the length is null or outside 1 to ``capacity``. Empty input returns no rows.
    """
    chunks = store(chunks.drop("sequence_id", "offset"), "pieces", compact=True)
    valid_chunks = chunks.filter(col("length").between(1, capacity))
    histogram = dict(valid_chunks.groupBy("length").count().collect())
    plan = plan_best_fit(histogram, capacity)
    schema = dict.fromkeys(SlotRange._fields, "bigint")
    slots = literal_rows(chunks.sparkSession, map(SlotRange._asdict, plan), schema)

    rows = chunks.select(struct("*").alias("row"), "doc_id", "piece", "length")
    max_count = max(histogram.values(), default=0)
    ranked = with_rank(
        rows, "length", xxhash64("doc_id", "piece"), max_count, "doc_id", "piece"
    )
    join_condition = (ranked.length == slots.length) & expr(
        "first_rank <= rank AND rank < end_rank"
    )
    assigned = ranked.join(broadcast_if_small(slots, len(plan)), join_condition, "left")
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * row.length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequence_tokens = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            sequence_tokens.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
