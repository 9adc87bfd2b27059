"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) as a table of n-grams.

An n-gram is its token ids packed into one integer, the latest in the lowest bits. Backoff weights
are folded into the probabilities (Heafield, Koehn and Lavie, 2012), so a text's log-probability is
a constant plus, for each token, the ``weight`` of the longest n-gram that ends there.

All n-grams that end in the same two tokens lie in one shard. So one join finds a token's longest
match, and no key has more rows than the vocabulary has ids to put before it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    octet_length,
    pmod,
    rint,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vitalstar.llm.arrays import (
    blocks,
    lookup_sorted,
    offsets_to_segment_ids,
    compress_ints,
    compress_sorted_ints,
    unpack,
    decompress_sorted_ints,
)
from vitalstar.llm.corpus import get_parallelism, store
from vitalstar.llm.tokenizer import TokenEncoder
from vitalstar.operators.merge import union_all

# Weights are whole multiples of this many nats, so that sums do not depend on their order.
_NATS_PER_UNIT = 2.0**-24
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_PRIME = 2**31 - 1
# A look-up task gets the postings of about this much text.
_TEXT_BYTES_PER_TASK = 32 << 20
# A counting task adds up its blocks until it knows this many n-grams.
_MAX_BUFFERED_NGRAMS = 1_000_000
# A task holds a tally or the hot n-grams too, so it caches fewer words and takes less text at once.
_CACHE_BYTES = 32 << 20
_BLOCK_BYTES = 1 << 20
# What a block of texts sends to a shard: postings to look up, or else totals to pass on.
_MESSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("shard", "sender"), pa.int64()),
        **dict.fromkeys(("doc_ids", "grams", "holders"), pa.binary()),
        **dict.fromkeys(("n_tokens", "weight"), pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class NgramEncoder:
    """Turns texts into packed n-grams. A text is padded with begin marks and has one end mark."""

    encoder: TokenEncoder
    order: int

    @property
    def end(self) -> int:
        """The id that stands after a text."""
        return self.encoder.vocabulary_size

    @property
    def begin(self) -> int:
        """The id that stands before a text."""
        return self.end + 1

    @property
    def bits(self) -> int:
        """The bits of one id."""
        return self.begin.bit_length()

    def mask(self, tokens: int) -> int:
        """The bits of an n-gram's last tokens."""
        return (1 << self.bits * tokens) - 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The n-gram that ends at each token and end mark, and the bounds of each text."""
        ids, bounds = self.encoder.encode_closed(texts, self.end)
        grams = earlier = ids.astype(np.int64)
        for distance in range(1, self.order):
            earlier = np.roll(earlier, 1)
            earlier[bounds[:-1]] = self.begin
            grams = grams | earlier << self.bits * distance
        return grams, bounds


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. Its ``table`` has ``n``, ``gram``, ``count`` and ``weight``."""

    ngrams: NgramEncoder
    table: DataFrame
    opening_weight: int
    unseen_weight: int


def train_kneser_ney(
    texts: DataFrame, order: int = 3, tokenizer_path: str | None = None
) -> KneserNeyModel:
    """Estimate a model from every ``text``. Without texts, all tokens are equally likely."""
    ngrams = NgramEncoder(
        TokenEncoder(texts.sparkSession, tokenizer_path, _CACHE_BYTES), order
    )
    if not 2 <= order <= 63 // ngrams.bits:
        raise ValueError(
            f"With this tokenizer the order must be 2 to {63 // ngrams.bits}"
        )
    counts = _compute_adjusted_counts(texts, ngrams)
    discounted = {n: _with_discount(level) for n, level in counts.items()}
    contexts = _compute_context_stats(discounted, ngrams)
    uniform = 1 / (ngrams.end + 1)

    levels: dict[int, DataFrame] = {}
    for n in range(1, order + 1):
        level = discounted[n].withColumn("context", shiftright("gram", ngrams.bits))
        level = level.join(contexts[n], "context")
        if n == 1:
            level = level.withColumn("lower", lit(uniform))
        else:
            lower = levels[n - 1].selectExpr(
                "gram AS suffix", "probability AS lower", "prepaid"
            )
            level = level.withColumn(
                "suffix", _ngram_suffix(ngrams, "gram", n - 1)
            ).join(lower, "suffix")
        if n < order:
            own = contexts[n + 1].selectExpr("context AS gram", "backoffs AS prepaid")
            level = (
                level.drop("prepaid").join(own, "gram", "left").fillna(0.0, "prepaid")
            )
        probability = expr("(count - discount) / total + gamma * lower")
        weight = _to_fixed_point(log(probability) + col("prepaid") - col("backoffs"))
        entry = lit(n).alias("n"), "gram", "count", weight.alias("weight")
        for_next_order = (
            (probability.alias("probability"), "prepaid") if n < order else ()
        )
        levels[n] = _materialize_sorted(
            level.select(*entry, *for_next_order), "gram", "ngrams"
        )

    before_text = sum(ngrams.begin << ngrams.bits * place for place in range(order - 1))
    opening = contexts[order].where(col("context") == before_text).first()
    root = contexts[1].first()
    return KneserNeyModel(
        ngrams,
        union_all(list(levels.values())).select("n", "gram", "count", "weight"),
        opening_weight=round(opening.backoffs / _NATS_PER_UNIT) if opening else 0,
        unseen_weight=round(
            math.log(uniform * (root.gamma if root else 1)) / _NATS_PER_UNIT
        ),
    )


def _compute_adjusted_counts(
    texts: DataFrame, ngrams: NgramEncoder
) -> dict[int, DataFrame]:
    """By order: how often the longest n-grams occur, and after how many tokens the others do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few_texts = blocks(batches, "text", limit=_BLOCK_BYTES)
        for grams, counts in iter_partial_counts(
            ngrams.of(block["text"])[0] for block in few_texts
        ):
            yield pa.record_batch({"gram": grams, "count": counts})

    partial = (
        texts.select("text").dropna().mapInArrow(count, "gram bigint, count bigint")
    )
    longest = partial.groupBy("gram").agg(F.sum("count").alias("count"))
    counts = {ngrams.order: _materialize_sorted(longest, "gram", "counts")}
    for n in reversed(range(1, ngrams.order)):
        suffixes = counts[n + 1].groupBy(_ngram_suffix(ngrams, "gram", n).alias("gram"))
        counts[n] = _materialize_sorted(suffixes.count(), "gram", "counts")
    return counts


def iter_partial_counts(
    arrays: Iterable[np.ndarray], limit: int = _MAX_BUFFERED_NGRAMS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values and their counts, begun afresh whenever there are ``limit`` of them."""
    known = totals = nothing = np.zeros(0, np.int64)
    for array in arrays:
        values, counts = np.unique(array, return_counts=True)
        found, places = lookup_sorted(known, values)
        totals[places] += counts[found]
        gaps = np.searchsorted(known, values[~found])
        known = np.insert(known, gaps, values[~found])
        totals = np.insert(totals, gaps, counts[~found])
        if len(known) >= limit:
            yield known, totals
            known = totals = nothing
    if len(known):
        yield known, totals


def _materialize_sorted(level: DataFrame, key: str, purpose: str) -> DataFrame:
    """Store a table of the model in the order in which it takes least space."""
    return store(level.sortWithinPartitions(key), purpose, compact=True)


def estimate_discounts(
    once: int, twice: int, thrice: int, four_times: int
) -> tuple[float, ...]:
    """What to take from counts of 1, 2 and more, given how many n-grams have counts of 1 to 4."""
    if not (once and twice and thrice):
        return _FALLBACK_DISCOUNTS
    scale = once / (once + 2 * twice)
    steps = enumerate((twice / once, thrice / twice, four_times / thrice), 1)
    discounts = tuple(count - (count + 1) * scale * ratio for count, ratio in steps)
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _with_discount(level: DataFrame) -> DataFrame:
    spectrum = level.agg(
        *[count_if(col("count") == count) for count in range(1, 5)]
    ).first()
    one, two, more = estimate_discounts(*spectrum)
    discount = when(col("count") == 1, one).when(col("count") == 2, two).otherwise(more)
    return level.withColumn("discount", discount)


def _compute_context_stats(
    discounted: dict[int, DataFrame], ngrams: NgramEncoder
) -> dict[int, DataFrame]:
    """By order: each context's ``total``, the mass ``gamma`` that it leaves to the next lower
    order, and ``backoffs``, the log-weight of backing off from it all the way to a unigram.
    """
    contexts: dict[int, DataFrame] = {}
    for n in sorted(discounted):
        level = discounted[n].groupBy(shiftright("gram", ngrams.bits).alias("context"))
        gamma = F.sum("discount") / F.sum("count")
        level = level.agg(F.sum("count").alias("total"), gamma.alias("gamma"))
        if n == 1:
            level = level.withColumn("backoffs", lit(0.0))
        else:
            shorter = contexts[n - 1].selectExpr("context AS suffix", "backoffs")
            level = level.withColumn("suffix", _ngram_suffix(ngrams, "context", n - 2))
            level = level.join(shorter, "suffix").drop("suffix")
            level = level.withColumn("backoffs", col("backoffs") + log("gamma"))
        contexts[n] = _materialize_sorted(level, "context", "contexts")
    return contexts


def _ngram_suffix(ngrams: NgramEncoder, column: str, tokens: int) -> Column:
    return col(column).bitwiseAND(lit(ngrams.mask(tokens)).cast("bigint"))


def _to_fixed_point(nats: Column) -> Column:
    return rint(nats / _NATS_PER_UNIT).cast("bigint")


def perplexities(
    texts: DataFrame,
    model: KneserNeyModel,
    *,
    hot_ngrams: int = 1_000_000,
    ngrams_per_shard: int = 500_000,
) -> DataFrame:
    """Each text's ``n_tokens``, with the end mark, and its ``perplexity`` per token.

    ``texts`` are as :func:`vitalstar.llm.corpus.texts_of` gives them. The ``hot_ngrams`` most
    frequent n-grams are sent to the texts, and all other tokens to the model's shards. Neither
    parameter changes a result.
    """
    is_hot = _build_hot_ngram_filter(model, hot_ngrams)
    cold = replace(model, table=model.table.where(~is_hot))
    shards = cold.table.count() // ngrams_per_shard + 1
    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    copies = max(
        1, round(max(size // _TEXT_BYTES_PER_TASK, get_parallelism(texts)) / shards)
    )
    messages = _score_hot_ngrams(texts, model.ngrams, model.table.where(is_hot), shards)
    parts = _join_shards(messages, cold, shards, copies)
    nats = (F.sum("weight") + model.opening_weight) * _NATS_PER_UNIT
    return parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        exp(-nats / F.sum("n_tokens")).alias("perplexity"),
    )


def _score_hot_ngrams(
    texts: DataFrame, ngrams: NgramEncoder, top: DataFrame, shards: int
) -> DataFrame:
    """Each block's messages: the weights of its hot n-grams, and postings for the others."""
    hot = _broadcast_weights(top)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_weights = hot.value
        for block in blocks(batches, "text", limit=_BLOCK_BYTES):
            grams, bounds = ngrams.of(block["text"])
            # A binary search is several times faster for values that come in order.
            ascending = np.argsort(grams)
            found, places = lookup_sorted(known, grams[ascending])
            weights = np.zeros_like(grams)
            cold = np.ones(len(grams), bool)
            weights[ascending[found]], cold[ascending[found]] = (
                known_weights[places],
                False,
            )
            doc_ids = block["doc_id"].to_numpy()
            postings = _postings(
                grams[cold],
                doc_ids[offsets_to_segment_ids(bounds)[cold]],
                ngrams,
                shards,
            )
            sender = int(doc_ids[0])
            totals = {
                "shard": _hash_to_shard(sender, shards),
                "doc_ids": compress_ints(doc_ids.view(np.uint64)),
                "n_tokens": np.diff(bounds),
                "weight": np.add.reduceat(weights, bounds[:-1]),
            }
            messages = [
                {"sender": sender, **message} for message in (totals, *postings)
            ]
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)

    return texts.select("doc_id", "text").mapInArrow(
        settle, from_arrow_schema(_MESSAGE_SCHEMA)
    )


def _build_hot_ngram_filter(model: KneserNeyModel, limit: int) -> Column:
    """A condition for at most ``limit`` of the longest n-grams, which are cut off at a count."""
    longest = col("n") == model.ngrams.order
    spectrum = (
        model.table.where(longest).groupBy(F.least("count", lit(100_000))).count()
    )
    taken, least = 0, math.inf
    for uses, grams in sorted(spectrum.collect(), reverse=True):
        if (taken := taken + grams) > limit:
            break
        least = uses
    return longest & (col("count") >= least)


def _broadcast_weights(level: DataFrame) -> Broadcast:
    """The grams and weights of a level whose size the caller has bounded."""
    weights = _sorted_weights(level.select("gram", "weight").toArrow())
    return level.sparkSession.sparkContext.broadcast(weights)


def _sorted_weights(level: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    grams = level["gram"].to_numpy()
    order = np.argsort(grams)
    return grams[order], level["weight"].to_numpy()[order]


def _postings(
    grams: np.ndarray, doc_ids: np.ndarray, ngrams: NgramEncoder, shards: int
) -> Iterator[dict]:
    """For each shard, its n-grams among these and the documents that hold them, compressed."""
    homes = _hash_to_shard(grams & ngrams.mask(2), shards)
    for shard, own in pd.Series(homes).groupby(homes).indices.items():
        own = own[np.argsort(grams[own])]
        holders, members = pd.factorize(doc_ids[own])
        yield {
            "shard": shard,
            "grams": compress_sorted_ints(grams[own].view(np.uint64)),
            "holders": compress_ints(holders),
            "doc_ids": compress_ints(members.view(np.uint64)),
        }


def _hash_to_shard[Pair: (Column, np.ndarray, int)](
    last_two: Pair, shards: int
) -> Pair:
    """A multiplicative hash that columns and arrays compute alike."""
    return last_two % _PRIME * 950_706_376 % _PRIME % shards


def _join_shards(
    messages: DataFrame, model: KneserNeyModel, shards: int, copies: int
) -> DataFrame:
    """Partial weights of documents, from joining their postings with the model's shards.

    A shard has as many ``copies`` as it takes to keep the postings of one task few.
    """
    ngrams, unseen = model.ngrams, model.unseen_weight
    # A task that referred to ``ngrams`` would keep the tokenizer and its cache in the worker.
    masks = {n: ngrams.mask(n) for n in range(1, ngrams.order + 1)}
    unigrams = _broadcast_weights(model.table.where("n = 1"))

    def look_up(postings: pa.Table, shard: pa.Table) -> pa.Table:
        levels = {1: unigrams.value}
        for n in range(2, len(masks) + 1):
            levels[n] = _sorted_weights(shard.filter(shard["n"].to_numpy() == n))
        doc_ids, n_tokens, totals = [], [], []
        for message in (
            row for few in postings.to_batches(16) for row in few.to_pylist()
        ):
            doc_ids.append(unpack(message["doc_ids"]).view(np.int64))
            if message["grams"] is None:
                n_tokens.append(message["n_tokens"])
                totals.append(message["weight"])
                continue
            grams = decompress_sorted_ints(message["grams"]).view(np.int64)
            weights = np.full(len(grams), unseen)
            for n, (known, known_weights) in levels.items():
                found, places = lookup_sorted(known, grams & masks[n])
                weights[found] = known_weights[places]
            holders = unpack(message["holders"]).view(np.int64)
            totals.append(np.bincount(holders, weights).astype(np.int64))
            n_tokens.append(np.zeros_like(totals[-1]))
        columns = [
            pa.chunked_array(parts, pa.int64()) for parts in (doc_ids, n_tokens, totals)
        ]
        return pa.table(columns, names=["doc_id", "n_tokens", "weight"])

    own_copy = pmod(xxhash64("sender"), lit(copies)).cast("int")
    postings = messages.withColumn("copy", own_copy)
    table = model.table.where("n > 1").select(
        "n",
        "gram",
        "weight",
        _hash_to_shard(_ngram_suffix(ngrams, "gram", 2), shards).alias("shard"),
        explode(sequence(lit(0), lit(copies - 1))).alias("copy"),
    )
    cells = postings.groupBy("shard", "copy").cogroup(table.groupBy("shard", "copy"))
    return cells.applyInArrow(look_up, "doc_id bigint, n_tokens bigint, weight bigint")
