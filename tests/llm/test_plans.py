"""Tests for cluster execution: native operators stay in the JVM, and retries are deterministic."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests.llm.support import documents, generate_text
from vitalstar.llm import corpus
from vitalstar.llm.decontamination import find_contamination
from vitalstar.llm.licenses import scan_licenses
from vitalstar.llm.lm_scoring import score_documents
from vitalstar.llm.packing import chunk_documents, pack_chunks
from vitalstar.llm.sharding import shuffle_into_shards
from vitalstar.sources.scratch import materialize
from vitalstar.sources.tables import read_table

NATIVE_OPERATORS = {
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id").limit(2)
    ),
    "licenses": lambda docs: scan_licenses(docs.withColumnRenamed("source", "path")),
    "sharding": lambda docs: shuffle_into_shards(docs, 3),
}
ORDER_SENSITIVE_OPERATORS = {
    "packing": lambda docs: pack_chunks(chunk_documents(docs, 32, end_id=2), 32),
    "scoring": lambda docs: score_documents(docs, lit(True), order=2),
    "sharding": NATIVE_OPERATORS["sharding"],
}


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_plans_have_no_python_execution_or_cross_joins(
    spark, sample_dir, monkeypatch, capsys, name
):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    NATIVE_OPERATORS[name](read_table(spark, sample_dir, "documents")).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("name", ORDER_SENSITIVE_OPERATORS)
def test_results_are_deterministic_when_task_retries_reorder_rows(spark, name):
    def fail_once_then_reverse(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        yield from (batch[::-1] if is_retry else batch for batch in batches)
        if not is_retry:
            raise OSError("executor lost")

    stable_df = documents(spark, [(n, generate_text(n, n)) for n in range(40)])
    flaky_df = stable_df.mapInArrow(fail_once_then_reverse, stable_df.schema)
    expected, actual = (
        sorted(ORDER_SENSITIVE_OPERATORS[name](docs).collect())
        for docs in (stable_df, flaky_df)
    )
    assert expected == actual
