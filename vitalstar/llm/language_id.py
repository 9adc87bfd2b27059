"""Language identification with support for multilingual documents.

Each language is a distribution over hashed byte n-grams, and a document is a mixture of them (Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents",
2014). Expectation-maximisation estimates the proportions. A language is added to a document's
mixture only if it improves the log-likelihood by more than a penalty. A uniform background
component accounts for n-grams that no language explains.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from vitalstar.llm.arrays import blocks, lengths_to_offsets, flatten_bytes
from vitalstar.llm.corpus import prepare_texts

UNDETERMINED = "und"
# Together, these two limits cap the model size at 135 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_BUCKETS = 1 << _BUCKET_BITS
_ORDERS = (2, 4)
_SMOOTHING = 0.01
_BLOCK_BYTES = 1 << 20
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3
_SPACE = 0x20
_LETTERS_ONLY_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)], "u1"
)
_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "explained": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


class LanguageModel(NamedTuple):
    """Probabilities by n-gram bucket (row) and language (column), with the background last."""

    languages: list[str]
    probabilities: np.ndarray


def train_languages(documents: DataFrame) -> LanguageModel:
    """Train a model from n-gram counts over the full ``text`` of rows with a non-null ``lang``.

    If no rows are labelled, the model has no languages. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` distinct languages.
    """
    labelled = documents.where(col("lang").isNotNull())
    lang_col = col("lang").cast("string").alias("lang")
    lang_rows = labelled.select(lang_col).distinct().limit(MAX_LANGUAGES + 1).collect()
    languages = sorted(row.lang for row in lang_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS), np.int64)
        for block in blocks(batches, "text", limit=_BLOCK_BYTES):
            for language in block["lang"].unique():
                buckets, _ = _hash_ngrams(
                    block["text"].filter(pc.equal(block["lang"], language))
                )
                bucket_counts = np.bincount(buckets.ravel(), minlength=_BUCKETS)
                counts[languages.index(language.as_py())] += bucket_counts
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    texts = prepare_texts(labelled, lang_col).withColumn(
        "text", make_valid_utf8("text")
    )
    partial_counts = texts.mapInArrow(count_ngrams, "cell bigint, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages) + 1, _BUCKETS), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    counts[-1] = 1
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / _BUCKETS
    return LanguageModel(languages, np.ascontiguousarray(smoothed.T))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 25.0,
    penalty_per_ngram: float = 0.03,
) -> DataFrame:
    """Predict each document's languages, using its full text as the only input.

    ``languages`` lists the detected languages and their shares in descending order, and
    ``explained`` is the sum of the shares. ``lang_pred`` is the top language and ``score`` is its
    share, with ties broken by ascending name. Each additional language must improve the
    log-likelihood by more than ``penalty`` nats plus ``penalty_per_ngram`` per n-gram.

    Texts that are null or contain no letters are labelled ``und`` with a score of 0, as are all
    texts if the model has no languages. Rows with a null id are dropped, duplicate ids keep the
    maximum text, and other columns are ignored. Empty input returns no rows.
    """
    broadcast_probs = documents.sparkSession.sparkContext.broadcast(model.probabilities)
    languages = model.languages

    def predict_document(doc_id: int, has_letter: bool, buckets: np.ndarray) -> dict:
        mixture = []
        if has_letter and languages:
            unique_buckets, counts = np.unique(buckets, return_counts=True)
            total_penalty = penalty + penalty_per_ngram * buckets.size
            likelihoods = broadcast_probs.value.take(unique_buckets, axis=0).T.astype(
                np.float64, order="C"
            )
            mixture = select_mixture(
                likelihoods, counts.astype(np.float64), total_penalty
            )
        shares = [(languages[lang_idx], share) for lang_idx, share in mixture]
        top_language, score = shares[0] if shares else (UNDETERMINED, 0.0)
        explained = min(1.0, sum(share for _, share in shares))
        return dict(
            zip(_RESULT_SCHEMA.names, (doc_id, top_language, score, explained, shares))
        )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", limit=_BLOCK_BYTES):
            buckets, offsets = _hash_ngrams(block["text"])
            doc_buckets = np.split(buckets, offsets[1:-1])
            rows = map(
                predict_document,
                block["doc_id"].to_pylist(),
                block["has_letter"].to_pylist(),
                doc_buckets,
            )
            yield pa.RecordBatch.from_pylist(list(rows), _RESULT_SCHEMA)

    texts = prepare_texts(documents).withColumns(
        {"text": make_valid_utf8("text"), "has_letter": col("text").rlike(r"\p{L}")}
    )
    return texts.mapInArrow(predict_batches, from_arrow_schema(_RESULT_SCHEMA))


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> list[tuple[int, float]]:
    """Greedily select languages for the n-gram counts and return (row index, share) pairs.

    ``likelihoods`` has one row per language, followed by the background. Selection starts with the
    most likely single language and tries the others in descending order of their share in the full
    mixture. It stops once even the full mixture's log-likelihood gain would not exceed ``penalty``.
    """
    background_idx = len(likelihoods) - 1
    initial_idx = int(np.argmax(np.log(likelihoods[:background_idx]) @ counts))
    selected = [background_idx, initial_idx]
    shares, loglik = estimate_shares(likelihoods[selected], counts)
    full_shares, full_loglik = estimate_shares(likelihoods, counts)
    for lang_idx in np.argsort(-full_shares[:background_idx], kind="stable").tolist():
        if full_loglik - loglik <= penalty:
            break
        if lang_idx != initial_idx:
            trial_shares, trial_loglik = estimate_shares(
                likelihoods[[*selected, lang_idx]], counts
            )
            if trial_loglik - loglik > penalty:
                selected = [*selected, lang_idx]
                shares = trial_shares
                loglik = trial_loglik
    return sorted(
        zip(selected[1:], shares[1:].tolist()), key=lambda pair: (-pair[1], pair[0])
    )


def estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a mixture of the rows with EM and return its proportions and log-likelihood."""
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_ITERATIONS):
        expected_counts = shares * (likelihoods @ (counts / (shares @ likelihoods)))
        prev_shares = shares
        shares = expected_counts / expected_counts.sum()
        if np.abs(shares - prev_shares).max() < _TOLERANCE:
            break
    return shares, float(counts @ np.log(shares @ likelihoods))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, one row per position, and each text's row offsets.

    Texts are lowercased, and runs of non-letter ASCII characters are collapsed to one space. Texts
    are separated by three spaces so that no four-byte window spans two of them.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _LETTERS_ONLY_TABLE.take(data)
    is_letter = data != _SPACE
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    offsets = lengths_to_offsets(keep_mask)[offsets]
    padded = np.insert(data[keep_mask], np.repeat(offsets, 3), _SPACE)
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    grams = [windows >> (32 - 8 * order) for order in _ORDERS]
    buckets = np.stack(grams, axis=1) * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets, offsets + 3 * np.arange(len(offsets))
