"""Compute document log-probabilities under an n-gram model trained on the corpus itself.

The model is unpruned and fully distributed. Texts are grouped into blocks, and each block requests
the training counts of its distinct n-grams (Brants et al., "Large Language Models in Machine
Translation", 2007). It then builds the part of the backoff automaton reachable from its texts and
traverses it once.

N-grams are identified by 64-bit fingerprints. The end-of-sequence (EOS) token also serves as the
context for a document's first word.
"""

from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema

from vitalstar.llm.arrays import blocks, lengths_to_offsets, compress_ints, unpack
from vitalstar.llm.automaton import ROOT_STATE, Arcs, BackoffAutomaton
from vitalstar.llm.corpus import get_parallelism, store, prepare_texts
from vitalstar.llm.count_exchange import (
    REQUEST_SCHEMA,
    CountExchange,
    resolve_count_requests,
    decode_response_counts,
)
from vitalstar.llm.words import extend_fingerprints, split_words
from vitalstar.operators.merge import union_all

# Larger blocks deduplicate more lookups, since each distinct n-gram is requested once per block.
_BLOCK_BYTES = 1 << 22
_EOS_ID = 0
_EOS_FINGERPRINT = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = """block bigint, tokens bigint, train_tokens bigint, doc_ids array<bigint>,
    trains array<boolean>, lengths array<bigint>, labels binary, fingerprints binary"""
_SCORE_SCHEMA = """doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint,
    base_score double, score double"""


class _SmoothingParams(NamedTuple):
    train_tokens: int
    vocabulary: int
    prior: float


def score_documents(
    documents_df: DataFrame,
    is_train: Column,
    *,
    order: int = 3,
    prior: float = 10.0,
    tokens_per_shard: int = 2_000_000,
    max_fan_out: int = 512,
) -> DataFrame:
    """Score each full document with a model trained on the rows where ``is_train`` is true.

    Text is split on ASCII whitespace, A-Z is lowercased, and one EOS token is appended. The unigram
    probability is ``(c + 1) / (N + V + 1)`` for ``N`` training tokens and vocabulary size ``V``.
    Given a context ``h``, it is ``(c(hw) + a * p_backoff) / (c(h) + a)`` with ``a = c(h) + prior``,
    so the lower-order model gets at least half the weight, and more when ``h`` is rare.

    Returns ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` and ``score`` (unigram and full-model log10 probabilities) and ``train_tokens``.
    ``tokens_per_shard`` and ``max_fan_out`` tune the count exchange and do not affect results.

    Null or empty text is a single EOS token. With no training documents, all scores are 0. Rows
    with a null ID are dropped, duplicate IDs keep the row with the maximum text, and extra columns
    are ignored. Empty input returns no rows.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order and the prior must be positive")
    texts_df = prepare_texts(
        documents_df, coalesce(is_train, lit(False)).alias("trains")
    )
    blocks_df = store(texts_df.mapInArrow(_encode_blocks, _BLOCK_SCHEMA), "blocks")
    total_tokens, train_tokens = blocks_df.agg(
        F.sum("tokens"), F.sum("train_tokens")
    ).first()
    num_shards = max(
        2 * get_parallelism(texts_df), (total_tokens or 0) // tokens_per_shard
    )
    exchange = CountExchange.over(num_shards, max_fan_out)

    response_dfs, num_distinct_ngrams = [], {}
    for n in range(1, order + 1):
        requests_df = blocks_df.mapInArrow(
            partial(_requests, n, exchange), from_arrow_schema(REQUEST_SCHEMA)
        )
        counts_df, num_distinct_ngrams[n] = resolve_count_requests(
            exchange, requests_df
        )
        response_dfs.append(counts_df.withColumn("n", lit(n)))
    smoothing = _SmoothingParams(train_tokens or 0, num_distinct_ngrams[1], prior)

    def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            _TokenBlock(block.to_pylist()[0]), responses, order, smoothing
        )

    grouped_responses = union_all(response_dfs).groupBy("block")
    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(grouped_responses)
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )
    return scores_df.withColumn(
        "train_tokens", lit(smoothing.train_tokens).cast("bigint")
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", limit=_BLOCK_BYTES):
        words = split_words(block["text"])
        lengths = np.diff(words.bounds) + 1
        is_train = block["trains"].to_numpy(zero_copy_only=False)
        row = {
            "block": block["doc_id"][0].as_py(),
            "tokens": int(lengths.sum()),
            "train_tokens": int(lengths[is_train].sum()),
            "doc_ids": block["doc_id"].to_numpy(),
            "trains": is_train,
            "lengths": lengths,
            "labels": compress_ints(np.insert(words.labels + 1, words.bounds, _EOS_ID)),
            "fingerprints": np.insert(
                words.fingerprints, _EOS_ID, _EOS_FINGERPRINT
            ).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])


class _TokenBlock:
    """A block of documents concatenated into one token stream with a leading EOS token."""

    def __init__(self, row: dict[str, Any]) -> None:
        self.id = row["block"]
        self.doc_ids = row["doc_ids"]
        self.trains = row["trains"]
        self.lengths = np.array(row["lengths"], np.int64)
        self.labels = unpack(row["labels"]).view(np.int64)
        self._words = np.frombuffer(row["fingerprints"], np.uint64)[self.labels]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted distinct n-grams, and each occurrence's end position and n-gram index."""
        fingerprints = self._words
        is_valid = np.ones(len(self.labels), bool)
        for length in range(2, n + 1):
            fingerprints = extend_fingerprints(np.roll(fingerprints, 1), self._words)
            if length > 2:
                is_valid = np.roll(is_valid & (self.labels != _EOS_ID), 1)
        end_positions = np.flatnonzero(is_valid[1:]) + 1
        distinct_ngrams, ngram_ids = np.unique(
            fingerprints[end_positions], return_inverse=True
        )
        return distinct_ngrams, end_positions, ngram_ids

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document. ``values`` must exclude the leading EOS token."""
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])


def _requests(
    n: int, exchange: CountExchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield count requests with each block's distinct n-grams and their local training counts."""
    for block in (_TokenBlock(row) for batch in batches for row in batch.to_pylist()):
        ngrams, end_positions, ngram_ids = block.ngrams(n)
        is_train = np.repeat(block.trains, block.lengths)[end_positions - 1]
        yield exchange.request(
            block.id, ngrams, np.bincount(ngram_ids[is_train], minlength=len(ngrams))
        )


def _score_block(
    block: _TokenBlock, responses: pa.Table, order: int, smoothing: _SmoothingParams
) -> pa.Table:
    orders = responses["n"].to_numpy()
    counts_by_order = [
        decode_response_counts(responses.filter(orders == n))
        for n in range(1, order + 1)
    ]
    automaton, word_counts = _build_automaton(block, counts_by_order, smoothing)
    token_counts = word_counts[block.labels[1:]]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained_on": block.trains,
            "n_tokens": block.lengths,
            "n_known": block.totals((token_counts > 0).astype(np.int64)),
            "base_score": block.totals(
                np.log10(_unigram_probability(token_counts, smoothing))
            ),
            "score": block.totals(automaton.traverse(block.labels)[1:]),
        }
    )


def _unigram_probability(counts: np.ndarray, smoothing: _SmoothingParams) -> np.ndarray:
    return (counts + 1) / (smoothing.train_tokens + smoothing.vocabulary + 1)


def _build_automaton(
    block: _TokenBlock, counts_by_order: list[np.ndarray], smoothing: _SmoothingParams
) -> tuple[BackoffAutomaton, np.ndarray]:
    """Return the automaton reachable from a block's texts and the training count of each label.

    Each n-gram seen in training becomes an arc from its prefix state. Below the highest order it
    is also a state with a failure arc to its suffix. EOS transitions to the start state.
    """
    order = len(counts_by_order)
    word_counts = np.empty(block.labels.max() + 1)
    word_counts[block.labels[1:]] = counts_by_order[0][block.ngrams(1)[2]]
    labels = np.arange(len(word_counts))
    counts, ngram_by_position = word_counts, block.labels
    probs = _unigram_probability(counts, smoothing)
    backoff_states = np.full(len(labels), ROOT_STATE)
    states = labels + 1 if order > 1 else backoff_states
    start_state = states[_EOS_ID]
    arcs = [Arcs(backoff_states, labels, np.log10(probs), states)]
    failure_targets = [np.array([ROOT_STATE])]
    failure_weights = [np.zeros(1)]

    for n in range(2, order + 1):
        backoff_mass = counts + smoothing.prior
        failure_targets.append(backoff_states)
        failure_weights.append(np.log10(backoff_mass / (counts + backoff_mass)))
        _, end_positions, ngram_ids = block.ngrams(n)
        positions = np.empty(len(counts_by_order[n - 1]), np.int64)
        positions[ngram_ids] = end_positions
        prefix = ngram_by_position[positions - 1]
        suffix = ngram_by_position[positions]
        labels = block.labels[positions]
        probs = (counts_by_order[n - 1] + backoff_mass[prefix] * probs[suffix]) / (
            counts + backoff_mass
        )[prefix]
        source_states, backoff_states, counts = (
            states[prefix],
            states[suffix],
            counts_by_order[n - 1],
        )
        states = (
            np.arange(len(counts)) + sum(map(len, failure_targets))
            if n < order
            else backoff_states
        )
        arc_columns = (
            source_states,
            labels,
            np.log10(probs),
            np.where(labels == _EOS_ID, start_state, states),
        )
        arcs.append(Arcs(*[column[counts > 0] for column in arc_columns]))
        ngram_by_position = np.zeros_like(block.labels)
        ngram_by_position[end_positions] = ngram_ids

    failure_arcs = np.concatenate(failure_targets), np.concatenate(failure_weights)
    all_arcs = Arcs(*map(np.concatenate, zip(*arcs)))
    return BackoffAutomaton(all_arcs, *failure_arcs, memory=order - 1), word_counts
