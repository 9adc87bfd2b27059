"""Tests for language identification on held-out monolingual and mixed-language text."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
    deduplicate_texts,
    add_conflicting_columns,
)
from vitalstar.llm.language_id import (
    estimate_shares,
    identify_languages,
    train_languages,
)
from vitalstar.llm.queries import document_languages

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeinst", "bb": "aouklm", "cc": "eéüößz"}


@pytest.fixture(scope="module")
def model(spark):
    languages = list(ALPHABETS) * 10
    rows = [
        (n, generate_text(n, 600, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(98, None, "aa"), (99, "x", None)]
    return train_languages(add_conflicting_columns(documents(spark, rows)))


def test_em_recovers_mixture_proportions():
    likelihoods = np.array([[0.7, 0.2, 0.1], [0.1, 0.2, 0.7]])
    shares, _ = estimate_shares(likelihoods, 1000 * np.array([0.8, 0.2]) @ likelihoods)
    assert shares == pytest.approx([0.8, 0.2], abs=0.01)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    actual = collect_by_doc_id(document_languages(spark, sample_dir))
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    correct = [
        row.lang_pred == labels[doc_id]
        for doc_id, row in actual.items()
        if row.held_out
    ]
    assert actual.keys() == labels.keys() and sum(correct) >= 0.97 * len(correct) > 0
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_detects_languages_and_proportions_in_mixed_documents(spark, model):
    def mixed_text(**word_counts):
        return " ".join(
            generate_text(77, count, ALPHABETS[lang])
            for lang, count in word_counts.items()
        )

    texts = [
        mixed_text(aa=300),
        mixed_text(aa=100, bb=300),
        mixed_text(aa=500, bb=300, cc=100),
        mixed_text(aa=900, bb=1),
    ]
    actual = collect_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    languages = [
        [share.lang for share in actual[doc_id].languages] for doc_id in range(4)
    ]
    assert languages == [["aa"], ["bb", "aa"], ["aa", "bb", "cc"], ["aa"]]
    assert [share.share for share in actual[1].languages] == pytest.approx(
        [0.75, 0.25], abs=0.04
    )


def test_unknown_script_has_low_explained_ratio_and_labels_are_ignored(spark, model):
    rows = [
        (1, generate_text(1, 99, "жщюя"), "aa"),
        (2, generate_text(2, 99, ALPHABETS["bb"]).upper(), "aa"),
    ]
    actual = collect_by_doc_id(identify_languages(documents(spark, rows), model))
    assert (
        actual[1].explained < 0.2
        and actual[2].lang_pred == "bb"
        and actual[2].score > 0.9
    )


def test_handles_edge_case_rows(spark, model):
    actual = collect_by_doc_id(
        identify_languages(
            add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
        )
    )
    assert (
        actual.keys() == deduplicate_texts(EDGE_CASE_ROWS).keys()
        and actual[4].lang_pred == "aa"
    )
    undetermined = {
        doc_id: row.score
        for doc_id, row in actual.items()
        if row.lang_pred not in ALPHABETS
    }
    assert undetermined == dict.fromkeys((1, 2, 3, 2**63 - 1), 0.0)


def test_breaks_ties_by_language_name(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    actual = collect_by_doc_id(identify_languages(docs, train_languages(docs)))
    assert [row.lang_pred for row in actual.values()] == ["aa", "aa"]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = documents(spark, [])
    actual = identify_languages(
        documents(spark, [(1, "words")]), train_languages(empty_df)
    ).first()
    assert (actual.lang_pred, actual.score, actual.languages) == ("und", 0.0, [])
    assert identify_languages(empty_df, model).isEmpty()
