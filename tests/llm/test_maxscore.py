"""Tests that MaxScore matches brute-force scoring while reading fewer postings."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.support import read_sample_rows, table, add_conflicting_columns
from vitalstar.llm.maxscore import InvertedIndex, quantize, top_k
from vitalstar.llm.queries import nearest_embeddings

VECTOR_STRATEGY = st.dictionaries(st.integers(0, 7), st.integers(-4, 4))
LARGE_WEIGHT_VECTOR_STRATEGY = st.dictionaries(
    st.integers(0, 7), st.integers(-4, 4) | st.integers(-(2**63), 2**63 - 1)
)


def best(query, vectors, k):
    scores = {
        vec_id: sum(w * vector.get(term, 0) for term, w in query.items())
        for vec_id, vector in vectors.items()
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def brute_force_top_k(query_ids, vectors, k):
    hits = []
    for query_id in sorted(query_ids):
        candidates = {
            vec_id: vector for vec_id, vector in vectors.items() if vec_id != query_id
        }
        hits += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(best(vectors[query_id], candidates, k), 1)
        ]
    return hits


def build_index(vectors):
    list_type = pa.list_(pa.int64())
    columns = [
        list(vectors),
        list(map(list, vectors.values())),
        [[*v.values()] for v in vectors.values()],
    ]
    schema = pa.schema({"vec_id": pa.int64(), "terms": list_type, "weights": list_type})
    return InvertedIndex(pa.table(columns, schema=schema))


def search(index, query, k):
    return index.search(
        np.array(list(query), int), np.array(list(query.values()), int), k
    )


def create_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.map_(pa.int64(), pa.int64()))


@settings(max_examples=300, deadline=None)
@given(
    VECTOR_STRATEGY,
    st.dictionaries(st.integers(-50, 50), VECTOR_STRATEGY, min_size=1),
    st.integers(1, 6),
)
def test_shard_search_is_exact_with_ties_and_negative_weights(query, vectors, k):
    assert search(build_index(vectors), query, k) == best(query, vectors, k)


@settings(max_examples=300, deadline=None)
@given(
    LARGE_WEIGHT_VECTOR_STRATEGY,
    st.dictionaries(st.integers(-50, 50), LARGE_WEIGHT_VECTOR_STRATEGY, min_size=1),
    st.integers(1, 6),
)
def test_shard_search_is_exact_with_any_int64_weights(query, vectors, k):
    assert search(build_index(vectors), query, k) == best(query, vectors, k)


def test_skips_postings_of_non_essential_terms():
    vectors = {
        n: dict.fromkeys(range(10), 1) | ({99: 100 + n} if n < 20 else {})
        for n in range(2000)
    }
    index = build_index(vectors)
    query = dict.fromkeys([*range(10), 99], 1)
    assert search(index, query, 3) == best(query, vectors, 3)
    assert index.touched < 300


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    embeddings = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: {i: math.floor(256 * x) for i, x in enumerate(vector)}
        for vec_id, vector in embeddings
    }
    expected = brute_force_top_k(
        [vec_id for vec_id in vectors if vec_id % 50 == 0], vectors, 5
    )
    assert (
        sorted(map(tuple, nearest_embeddings(spark, sample_dir).collect())) == expected
    )


def test_merged_shards_and_query_blocks_match_brute_force(spark):
    rng = random.Random(1)
    vectors = {
        n: {t: rng.randint(-3, 3) for t in rng.sample(range(30), 4)} for n in range(90)
    }
    vectors |= dict.fromkeys(range(90, 135), vectors[0])
    vectors_df = add_conflicting_columns(create_vectors_df(spark, vectors.items()))
    result_df = top_k(
        vectors_df, vectors_df, 4, skip_own_id=True, postings_per_task=250
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, vectors, 4
    )


def test_handles_edge_case_embeddings(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan],
        [-math.inf, 1.0],
        [3e38, math.nan],
    ]
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, []),
        (3, [0.25]),
        (3, [0.25]),
        (4, [-1.0]),
        (4, [-2.0]),
    ]
    rows = [
        *enumerate(invalid_embeddings, 10),
        *valid_rows,
        (5, [8e6]),
        (6, [-8e6]),
        (7, [1e7]),
        (None, [1.0]),
    ]
    embeddings_df = table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    vectors_df = quantize(add_conflicting_columns(embeddings_df), 256)
    expected = {1: {0: 128, 1: -1}, 2: {}, 3: {0: 64}, 4: {0: -256}}
    expected |= {5: {0: 2_048_000_000}, 6: {0: -2_048_000_000}, 7: {0: 2_560_000_000}}
    result_df = top_k(vectors_df, vectors_df, 5, skip_own_id=True)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        expected, expected, 5
    )


def test_tolerates_score_overflow_outside_top_k(spark):
    vectors = {
        1: {0: 2**40, 1: 2**40},
        2: {0: 2**40, 1: 1 - 2**40},
        3: {0: -(2**40)},
        4: {0: 3},
    }
    vectors_df = create_vectors_df(spark, [*vectors.items(), (5, None)])
    result_df = top_k(vectors_df, vectors_df, 1, skip_own_id=True, postings_per_task=4)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, vectors, 1
    )


@pytest.mark.parametrize("weight", [2**40, -(2**40)])
def test_raises_when_top_k_score_overflows_int64(spark, weight):
    with pytest.raises(PySparkException, match="score of query 1 does not fit 64 bits"):
        top_k(
            create_vectors_df(spark, [(1, {0: 2**40})]),
            create_vectors_df(spark, [(2, {0: weight})]),
            1,
        ).collect()


def test_raises_when_finite_weight_overflows_int64(spark):
    embeddings_df = table(
        spark, [(1, [3e38])], vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    with pytest.raises(
        PySparkException, match="weight of vector 1 does not fit 64 bits"
    ):
        quantize(embeddings_df, 256).collect()


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, {1: None})])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df, 3).isEmpty()
        and top_k(empty_df, vectors_df, 3).isEmpty()
    )
