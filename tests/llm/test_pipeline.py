"""Tests that each pipeline filter drops its injected bad document and keeps the clean ones."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_encode,
    generate_text,
    deduplicate_texts,
    add_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(1000, 30)
CLEAN_DOCS = [(n, generate_text(n, 150), "xx") for n in range(100, 190)]
# Synthetic bad documents, one for each filtering stage.
INJECTED_DOCS = [
    (201, generate_text(201, 150, "жщюя"), None),
    (202, "!! ".join(generate_text(202, 150).upper().split()), "xx"),
    (203, CLEAN_DOCS[0][1] + " a tail", "xx"),
    (204, f"{generate_text(204, 120)} {BENCHMARK_TEXT}", "xx"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            dict(zip(("doc_id", "text", "lang"), row))
            for row in CLEAN_DOCS + INJECTED_DOCS
        ],
        "labels": [
            {"doc_id": doc_id, "quality": 1, "toxic": 0}
            for doc_id, _, _ in CLEAN_DOCS[:60]
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_TEXT}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_full_pipeline_packs_exactly_the_clean_documents(spark, folder):
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows}
    assert actual == {
        doc_id: [*reference_encode(text), 2] for doc_id, text, _ in CLEAN_DOCS
    }


def test_each_filter_drops_its_injected_document_and_handles_edge_cases(
    spark, folder, tmp_path
):
    rows = [*CLEAN_DOCS, *INJECTED_DOCS, *EDGE_CASE_ROWS]
    docs, remaining_ids, removed_by_stage = (
        add_conflicting_columns(documents(spark, rows)),
        set(deduplicate_texts(rows)),
        {},
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        ids = [row.doc_id for row in filtered_df.collect()]
        assert filtered_df.dtypes == docs.dtypes and len(ids) == len(
            remaining_ids.intersection(ids)
        )
        docs, remaining_ids, removed_by_stage[name] = (
            filtered_df,
            set(ids),
            remaining_ids.difference(ids),
        )
    assert {1, 2, 3, 2**63 - 1} <= removed_by_stage[
        "language_id"
    ] and 4 in remaining_ids
    rejected_ids = [
        {n for n in removed_ids if 100 <= n < 300}
        for removed_ids in removed_by_stage.values()
    ]
    assert rejected_ids == [{201}, {202}, {203}, {204}]
    assert {
        row.doc_id for row in packing_stage(spark, docs, folder).collect()
    } == remaining_ids


def test_language_stage_keeps_unlabelled_texts_with_letters(spark, folder):
    docs = documents(spark, [(1, "words"), (2, "12"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert filtered_df.collect() == [(1, "words", None)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), folder
    ).isEmpty()
