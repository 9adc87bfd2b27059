"""Tests that the executor-side compression and batching helpers are lossless."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vitalstar.llm.arrays import (
    blocks,
    compress_ints,
    compress_sorted_ints,
    unpack,
    decompress_sorted_ints,
)


@settings(deadline=None)
@given(
    st.sampled_from([8, 16, 24, 64]).flatmap(
        lambda bits: st.lists(st.integers(0, 2**bits - 1))
    )
)
def test_integer_compression_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert unpack(compress_ints(values)).tolist() == numbers
    assert decompress_sorted_ints(
        compress_sorted_ints(np.sort(values))
    ).tolist() == sorted(numbers)


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=30))))
def test_blocks_preserve_order_and_split_at_size_limit(batches):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    actual = [
        block["text"].to_pylist() for block in blocks(record_batches, "text", limit=20)
    ]
    assert sum(actual, []) == sum(batches, [])
    assert all(len("".join(texts[:-1])) + len(texts) <= 20 for texts in actual)
    assert all(len("".join(texts)) + len(texts) >= 20 for texts in actual[:-1])


def test_block_size_limit_counts_all_specified_columns():
    batch = pa.record_batch({"short": ["a"] * 5, "long": ["b" * 9] * 5})
    assert [len(block) for block in blocks([batch], "short", "long", limit=20)] == [
        2,
        2,
        1,
    ]
