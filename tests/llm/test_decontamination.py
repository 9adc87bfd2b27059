"""Tests that the prefix-filtered join matches a brute-force sliding-window search."""

import hashlib
import math

import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    reference_split_words,
    generate_text,
    read_sample_rows,
    deduplicate_texts,
    table,
    add_conflicting_columns,
)
from vitalstar.llm import corpus, decontamination
from vitalstar.llm.decontamination import find_contamination
from vitalstar.llm.queries import benchmark_contamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def runs(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def brute_force_contamination(rows, items, window=10, match_fn=None):
    expected = {}
    for doc_id, text in deduplicate_texts(rows).items():
        words = reference_split_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = reference_split_words(item_text, WORD_PATTERN)
            length = min(len(item_words), window or math.inf)
            windows = set(runs(item_words, length))
            for start, ngram in enumerate(runs(words, length) if length else []):
                if (
                    any(match_fn(w, ngram) for w in windows)
                    if match_fn
                    else ngram in windows
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update([] if item_id is None else [str(item_id)])
        expected[doc_id] = (
            doc_id,
            len(words),
            sorted(hit_positions),
            sorted(matched_ids),
        )
    return expected


def benchmark(spark, items):
    return add_conflicting_columns(
        table(spark, items, item_id=pa.int64(), text=pa.string())
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    actual = collect_by_doc_id(benchmark_contamination(spark, sample_dir))
    assert any(row.contaminated for row in actual.values())
    for doc_id, n_words, hits, item_ids in brute_force_contamination(
        rows, items
    ).values():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual.pop(doc_id) == (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            digest,
            bool(hits),
        )
    assert not actual


@pytest.mark.parametrize("room", [10**6, 1])
def test_edge_cases_match_brute_force_regardless_of_broadcast_limit(
    spark, monkeypatch, room
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", room)
    monkeypatch.setattr(decontamination, "_SIEVE_CELLS", room)
    numbered_text = " ".join(f"n{n}" for n in range(14))
    items = [
        (1, " ".join(LONG_TEXT.split()[-25:])),
        (2, "SAME, few"),
        (10, "words"),
        (10, "ünï"),
        (11, "Ünï"),
        (3, numbered_text),
        (3, numbered_text),
        (4, "ha " * 12),
        (5, None),
        (6, "?!"),
        (None, "comes twice"),
    ]
    nine_gram, ten_gram = (" ".join(numbered_text.split()[2 : 2 + n]) for n in (9, 10))
    extra_texts = [
        nine_gram,
        ten_gram.upper().replace(" ", "_\x00"),
        "ha " * 9,
        "ha " * 30,
        f"{nine_gram} x {ten_gram} {ten_gram}",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(extra_texts, 20)]
    result_df = find_contamination(
        add_conflicting_columns(documents(spark, rows)), benchmark(spark, items)
    )
    assert collect_by_doc_id(result_df) == brute_force_contamination(rows, items)


def test_fuzzy_matching_detects_full_items_with_substituted_words(spark):
    def is_fuzzy_match(window, ngram):
        bigram_matches = [a == b for a, b in zip(runs(window, 2), runs(ngram, 2))]
        return 10 * sum(bigram_matches) >= 7 * len(bigram_matches)

    items = [(n, generate_text(n, 21)) for n in range(6)]
    rows = []
    for n, item_text in items:
        words = [
            "other" if i % 3 == 1 and i < 3 * n else w
            for i, w in enumerate(item_text.split())
        ]
        rows.append(
            (n, " ".join([generate_text(50 + n, 15), *words, generate_text(60 + n, n)]))
        )
    options = {"window": None, "shingle": 2, "containment": 0.7}
    actual = collect_by_doc_id(
        find_contamination(documents(spark, rows), benchmark(spark, items), **options)
    )
    assert actual == brute_force_contamination(rows, items, None, is_fuzzy_match)
    assert sorted(doc_id for doc_id, row in actual.items() if row.item_ids) == [
        0,
        1,
        2,
        3,
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert result_df.collect() == [(1, 2, [], [])]
