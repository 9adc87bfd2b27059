"""Tests for quality filtering, with perplexities checked against a reference Kneser-Ney model."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    reference_encode,
    generate_text,
    read_sample_rows,
    deduplicate_texts,
    tokenizer,
    add_conflicting_columns,
)
from vitalstar.llm.corpus import prepare_texts
from vitalstar.llm.kneser_ney import (
    estimate_discounts,
    perplexities,
    iter_partial_counts,
    train_kneser_ney,
)
from vitalstar.llm.quality import classify_quality
from vitalstar.llm.queries import quality_by_perplexity


def build_reference_perplexity(training_texts, order):
    def ngrams(text):
        tokens = ["<s>"] * (order - 1) + reference_encode(text) + ["</s>"]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    counts = {
        order: Counter(ngram for text in training_texts for ngram in ngrams(text))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounted_counts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for ngram_counts in counts.values():
        counts_of_counts = Counter(ngram_counts.values())
        discounts = estimate_discounts(
            *[counts_of_counts[count] for count in (1, 2, 3, 4)]
        )
        for ngram, count in ngram_counts.items():
            discounted_counts[ngram] = count - discounts[min(count, 3) - 1]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]

    def probability(ngram):
        if not ngram:
            return 1 / (tokenizer().get_vocab_size() + 1)
        lower_order_prob = probability(ngram[1:])
        context = ngram[:-1]
        if not context_totals[context]:
            return lower_order_prob
        return (
            discounted_counts.get(ngram, 0) + backoff_mass[context] * lower_order_prob
        ) / context_totals[context]

    def perplexity(text):
        log_probs = [math.log(probability(ngram)) for ngram in ngrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))

    return perplexity


def select_training_ids(doc_ids):
    return {doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 3}


def trained_on(rows_by_id):
    return {doc_id for doc_id, row in rows_by_id.items() if row.trained_on}


def test_flushing_partial_counts_preserves_totals():
    arrays = np.random.default_rng(1).integers(0, 90, (20, 30))
    partial_counts = [
        Counter(dict(zip(*part))) for part in iter_partial_counts(arrays, limit=50)
    ]
    assert (
        1 < len(partial_counts) < len(arrays)
        and max(map(len, partial_counts)) < 50 + 30
    )
    assert sum(partial_counts, Counter()) == Counter(arrays.ravel())


def test_trains_on_full_training_folds_of_large_corpus(spark):
    text_expr = "concat('note ', id % 50) AS text"
    docs = spark.range(40_000).selectExpr("id AS doc_id", text_expr, "'en' AS lang")
    actual = collect_by_doc_id(classify_quality(docs, docs))
    assert trained_on(actual) == select_training_ids(range(40_000))
    reference_perplexity = build_reference_perplexity(
        [f"note {n % 50}" for n in trained_on(actual)], 3
    )
    assert actual[7].perplexity == pytest.approx(
        reference_perplexity("note 7"), rel=1e-6
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(60, 20, 10, 5) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(1, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(("order", "hot", "per_shard"), [(3, 300, 2000), (2, 0, 10**6)])
def test_perplexities_match_reference_implementation(spark, order, hot, per_shard):
    training_texts = [generate_text(seed, 150) for seed in range(1, 21)] + [""]
    rows = [*EDGE_CASE_ROWS, (20, training_texts[0]), (21, generate_text(99, 200))]
    model = train_kneser_ney(documents(spark, enumerate(training_texts)), order)
    texts_df = prepare_texts(documents(spark, rows))
    actual = collect_by_doc_id(
        perplexities(texts_df, model, hot_ngrams=hot, ngrams_per_shard=per_shard)
    )
    reference_perplexity = build_reference_perplexity(training_texts, order)
    assert actual.keys() == deduplicate_texts(rows).keys()
    for doc_id, text in deduplicate_texts(rows).items():
        assert actual[doc_id].n_tokens == len(reference_encode(text)) + 1
        assert actual[doc_id].perplexity == pytest.approx(
            reference_perplexity(text), rel=1e-6
        )


def test_each_language_has_its_own_threshold(spark):
    easy_rows = [(n, generate_text(n, 120, "ab"), "easy") for n in range(60)]
    hard_rows = [
        (n, generate_text(n, 120, "cdefghijklmnop"), "hard") for n in range(100, 160)
    ]
    outlier_rows = [
        (200, generate_text(200, 120, "cdefghijklmnop"), "easy"),
        (201, "#$%& ~~ " * 30, "hard"),
    ]
    trusted_df = spark.range(160).toDF("doc_id")
    docs = documents(spark, easy_rows + hard_rows + outlier_rows)
    actual = collect_by_doc_id(classify_quality(docs, trusted_df))
    assert trained_on(actual) == select_training_ids(
        doc_id for doc_id, _, _ in easy_rows + hard_rows
    )
    assert actual[0].threshold < actual[200].perplexity < actual[100].threshold
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {200, 201}
    ranked = sorted(
        (row.perplexity, row.bucket) for row in actual.values() if row.lang == "hard"
    )
    log_bins = [math.ceil(1000 * math.log(perplexity)) for perplexity, _ in ranked]
    tertiles = [
        (log_bin > log_bins[20]) + (log_bin > log_bins[40]) for log_bin in log_bins
    ]
    assert [bucket for _, bucket in ranked] == [
        ("head", "middle", "tail")[n] for n in tertiles
    ]


def test_rejects_low_quality_documents_regardless_of_their_proportion(spark):
    clean_rows = [(n, generate_text(n, 120, "ab"), "easy") for n in range(59)]
    # Synthetic low-quality rows: 40% duplicates of one text, plus one with lower perplexity.
    duplicate_rows = [(n, "#$%& ~~ " * 30, "easy") for n in range(100, 140)]
    lower_perplexity_row = (140, generate_text(140, 40, "ab") + " #$%& ~~" * 30, "easy")
    docs = documents(spark, [*clean_rows, *duplicate_rows, lower_perplexity_row])
    actual = collect_by_doc_id(classify_quality(docs, spark.range(59).toDF("doc_id")))
    assert actual[140].threshold < actual[140].perplexity < actual[100].perplexity
    assert actual[140].bucket == actual[100].bucket == "middle"
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == set(
        range(100, 141)
    )


def test_keeps_held_out_clean_documents_and_rejects_most_low_quality(spark, sample_dir):
    actual = collect_by_doc_id(quality_by_perplexity(spark, sample_dir))
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    clean_kept = [
        actual[doc_id].kept
        for doc_id, quality in labels
        if quality and not actual[doc_id].trained_on
    ]
    low_quality_kept = [
        actual[doc_id].kept for doc_id, quality in labels if not quality
    ]
    assert sum(clean_kept) >= 0.95 * len(clean_kept) > 0
    assert sum(low_quality_kept) <= 0.5 * len(low_quality_kept)


def test_rejects_only_blank_documents_when_trusted_set_is_empty(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = collect_by_doc_id(classify_quality(docs, docs.limit(0)))
    assert actual.keys() == deduplicate_texts(EDGE_CASE_ROWS).keys()
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {1, 2, 3}
    assert {(row.lang, row.threshold) for row in actual.values()} == {("und", None)}
    assert actual[4].perplexity == pytest.approx(tokenizer().get_vocab_size() + 1)


def test_empty_input_returns_no_rows(spark):
    assert classify_quality(
        documents(spark, []), spark.range(5).toDF("doc_id")
    ).isEmpty()
