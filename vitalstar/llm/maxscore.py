"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Vectors map terms to signed integer weights. Rows are hash-partitioned into shards, and blocks of
queries run against each shard's inverted index. The per-shard top-k results are then merged.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from vitalstar.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    offsets_to_segment_ids,
    ranges,
)
from vitalstar.llm.corpus import get_parallelism, deduplicate_by_id

_ALL_ROWS = slice(None)
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
# If the product of two norms is within this limit, no full or partial score can overflow int64.
_SAFE_NORM_PRODUCT = 2.0**62
_SCORE_OVERFLOW_MESSAGE = "A score of query %s does not fit 64 bits"
_WEIGHT_OVERFLOW_MESSAGE = "A weight of vector %s does not fit 64 bits"


def quantize(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Quantize embeddings to ``vec_id`` and ``vector``, mapping term i to ``floor(scale * x[i])``.

    Rows are dropped if ``embedding`` is null or has a null or non-finite component. For the
    remaining rows, a weight that overflows int64 raises an error.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(format_string(_WEIGHT_OVERFLOW_MESSAGE, "vec_id"))
        fits_int64 = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(fits_int64, floor(scaled)).otherwise(overflow_error)

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    entries = transform("embedding", lambda x, i: struct(i, quantize_component(x)))
    return embeddings_df.filter(is_finite).select(
        "vec_id", map_from_entries(entries).alias("vector")
    )


def top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    postings_per_task: int = 2_000_000,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``vector`` (a map of integers); extra columns are ignored. Ties
    are broken by smallest ID. Missing terms and null weights count as 0, so an empty vector scores
    0. Rows with a null ID or vector are dropped, and duplicate IDs keep the row with the maximum
    weights. If either input is empty, the result is empty. Scores are exact for all weights, and
    an error is raised only if a score in the final result overflows int64.

    Neither input is broadcast. Each task holds about ``postings_per_task`` weights from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = _vectors_to_arrays(queries_df)
    corpus_df = _vectors_to_arrays(corpus_df)
    num_blocks = _estimate_num_partitions(queries_df, postings_per_task)
    num_shards = max(
        _estimate_num_partitions(corpus_df, postings_per_task),
        get_parallelism(corpus_df) // num_blocks,
    )

    def partition_by_grid(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        keyed_df = df.select("*", shard.alias("shard"), block.alias("block"))
        return keyed_df.repartition(4 * num_shards * num_blocks, "shard", "block")

    def search_group(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_search_shard(queries, corpus, k, skip_own_id)), _HIT_SCHEMA
        )

    grouped_queries = partition_by_grid(
        queries_df, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
    ).groupBy("shard", "block")
    grouped_corpus = partition_by_grid(
        corpus_df, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    ).groupBy("shard", "block")
    hits_df = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        search_group, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = hits_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    score = coalesce(
        "score", raise_error(format_string(_SCORE_OVERFLOW_MESSAGE, "query_id"))
    )
    return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))


def _vectors_to_arrays(vectors_df: DataFrame) -> DataFrame:
    weights = transform(
        map_values("vector"), lambda w: coalesce(w.cast("bigint"), lit(0))
    )
    arrays_df = vectors_df.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        map_keys("vector").cast("array<bigint>").alias("terms"),
        weights.alias("weights"),
    )
    return deduplicate_by_id(
        arrays_df.filter(col("weights").isNotNull()), "vec_id", "weights"
    )


def _estimate_num_partitions(arrays_df: DataFrame, postings_per_task: int) -> int:
    return (
        arrays_df.agg(F.sum(size("terms") + 1)).first()[0] or 0
    ) // postings_per_task + 1


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> Iterator[dict[str, int | None]]:
    if not len(queries) or not len(corpus):
        return
    index = InvertedIndex(corpus)
    query_ids, offsets, terms, weights = _flatten_vectors(queries)
    for query_id, start, end in zip(query_ids.tolist(), offsets, offsets[1:]):
        for vec_id, score in index.search(
            terms[start:end], weights[start:end], k + skip_own_id
        ):
            if skip_own_id and vec_id == query_id:
                continue
            if score >= 2**63:
                raise OverflowError(_SCORE_OVERFLOW_MESSAGE % query_id)
            # Emit null (sorts last) on negative overflow, as other shards may have better hits.
            int64_score = score if score >= -(2**63) else None
            yield {"query_id": query_id, "vec_id": vec_id, "score": int64_score}


def _flatten_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    terms = vectors["terms"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    flat_arrays = terms.flatten().to_numpy(), weights.flatten().to_numpy()
    return vectors["vec_id"].to_numpy(), offsets, *flat_arrays


class InvertedIndex:
    """Inverted index for one shard. ``touched`` counts the weights read across all searches."""

    def __init__(self, vectors: pa.Table) -> None:
        self._ids, self._bounds, terms, self._weights = _flatten_vectors(vectors)
        self._vocabulary, self._terms = np.unique(terms, return_inverse=True)
        term_order = np.argsort(self._terms, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self._terms))
        posting_rows = offsets_to_segment_ids(self._bounds)[term_order]
        weights = self._weights[term_order]
        self._cuts = offsets
        self._holders = posting_rows
        self._held = weights
        self._highest = np.maximum.reduceat(weights, offsets[:-1]).clip(min=0)
        self._lowest = np.minimum.reduceat(weights, offsets[:-1]).clip(max=0)
        squared_norms = np.bincount(posting_rows, np.square(weights, dtype=float))
        self._largest_norm = math.sqrt(squared_norms.max(initial=0))
        # Store terms that occur in more than half the rows as dense columns to avoid lookups.
        self._columns = {}
        for term in np.flatnonzero(2 * np.diff(offsets) > len(self._ids)).tolist():
            term_slice = slice(offsets[term], offsets[term + 1])
            self._columns[term] = np.zeros(len(self._ids), np.int64)
            self._columns[term][posting_rows[term_slice]] = weights[term_slice]
        self._query = np.zeros(len(self._vocabulary), np.int64)
        self.touched = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return the IDs and scores of the top ``k`` rows.

        Terms are processed by descending upper bound. A term is essential, and its posting list
        fully scanned, while an unseen row could still reach the threshold on the remaining terms.
        Non-essential terms are probed only for candidates that can still reach it. If the norms
        allow an int64 overflow, the search falls back to Python's arbitrary-precision integers.
        """
        in_vocabulary, terms = lookup_sorted(self._vocabulary, terms)
        fits_int64 = (
            np.linalg.norm(weights[in_vocabulary]) * self._largest_norm
            <= _SAFE_NORM_PRODUCT
        )
        dtype = np.int64 if fits_int64 else object
        weights = weights[in_vocabulary].astype(dtype)
        upper_bounds = np.maximum(
            weights * self._highest[terms], weights * self._lowest[terms]
        )
        order = np.argsort(-upper_bounds)
        remaining_bounds = list(accumulate(upper_bounds[order][::-1].tolist()))[::-1]
        sorted_terms = list(
            zip(terms[order].tolist(), weights[order].tolist(), remaining_bounds)
        )

        self._query[terms] = weights
        scores = np.zeros(len(self._ids), dtype)
        threshold, num_essential = -math.inf, 0
        for term, weight, remaining_bound in sorted_terms:
            if remaining_bound < threshold:
                break
            posting_rows, posting_weights = self._postings(term)
            scores[posting_rows] += weight * posting_weights.astype(dtype, copy=False)
            self.touched += len(posting_weights)
            num_essential += 1
            if num_essential.bit_count() == 1:
                threshold = max(threshold, self._score_of_leaders(scores, k))
        threshold = max(threshold, self._score_of_leaders(scores, k))
        self._query[terms] = 0

        rows = np.arange(len(scores))
        for term, weight, remaining_bound in sorted_terms[num_essential:]:
            candidates = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[candidates]
            scores = scores[candidates] + weight * self._probe(term, rows).astype(
                dtype, copy=False
            )
        ids = self._ids[rows[scores >= threshold]]
        scores = scores[scores >= threshold]
        top_indices = np.lexsort((ids, -scores))[:k]
        return list(zip(ids[top_indices].tolist(), scores[top_indices].tolist()))

    def _postings(self, term: int) -> tuple[np.ndarray | slice, np.ndarray]:
        if term in self._columns:
            return _ALL_ROWS, self._columns[term]
        term_slice = slice(self._cuts[term], self._cuts[term + 1])
        return self._holders[term_slice], self._held[term_slice]

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        """Look up a term's weight in each of the given rows, defaulting to 0."""
        self.touched += len(rows)
        posting_rows, posting_weights = self._postings(term)
        if term in self._columns:
            return posting_weights[rows]
        found, positions = lookup_sorted(posting_rows, rows)
        weights = np.zeros(len(rows), np.int64)
        weights[found] = posting_weights[positions]
        return weights

    def _score_of_leaders(self, partial_scores: np.ndarray, k: int) -> int:
        """Return a lower bound on the k-th best score: the current top k's minimum full score."""
        top_rows = np.argpartition(-partial_scores, min(k, len(partial_scores)) - 1)[:k]
        lengths = self._bounds[top_rows + 1] - self._bounds[top_rows]
        positions = ranges(self._bounds[top_rows], lengths)
        self.touched += len(positions)
        products = (
            self._query[self._terms[positions]].astype(partial_scores.dtype)
            * self._weights[positions]
        )
        prefix_sums = np.concatenate([[0], np.cumsum(products)])
        return int(np.diff(prefix_sums[lengths_to_offsets(lengths)]).min())
