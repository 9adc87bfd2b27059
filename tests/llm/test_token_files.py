"""Tests for token files: lossless round trips, near-entropy compression and corruption checks."""

import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    reference_encode,
    read_sample_rows,
    deduplicate_texts,
    add_conflicting_columns,
)
from vitalstar.llm.queries import token_file_round_trip
from vitalstar.llm.rans import (
    PRECISION,
    RansCodec,
    CorruptBlockError,
    normalize_frequencies,
)
from vitalstar.llm.token_files import read_token_files, write_token_files


def expected_token_layout(rows):
    expected, start = {}, 0
    for doc_id, text in deduplicate_texts(rows).items():
        ids = np.array([*reference_encode(text), 0], "<u4")
        expected[doc_id] = (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)
    return expected


@pytest.fixture(scope="module")
def large_block():
    ids = np.random.default_rng(1).zipf(1.3, 1_200_001) % 5000
    codec = RansCodec(normalize_frequencies(np.bincount(ids)))
    return ids, codec, codec.encode(ids)


@pytest.fixture(scope="module")
def odd_dataset(spark, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("tokens"))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        add_conflicting_columns(documents(session, EDGE_CASE_ROWS)),
        dataset_dir,
        end_id=0,
    )
    return dataset_dir


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=1500))
def test_rans_codec_round_trip(ids):
    ids = np.array(ids, int)
    codec = RansCodec(normalize_frequencies(np.bincount(ids, minlength=1)))
    assert codec.decode(codec.encode(ids)).tolist() == ids.tolist()


def test_rare_ids_keep_nonzero_frequency_with_skewed_counts():
    frequencies = normalize_frequencies(np.array([10**14, 1, 0, 3]))
    assert frequencies.tolist() == [2**PRECISION - 2, 1, 0, 1]


def test_compressed_size_is_close_to_entropy(large_block):
    ids, codec, block = large_block
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * len(block) < 1.04 * -(counts @ np.log2(counts / len(ids)))
    assert np.array_equal(codec.decode(block), ids)


def test_detects_corruption_and_still_decodes_intact_segments(large_block):
    ids, codec, block = large_block
    # Simulate corruption by flipping one bit in the last segment.
    corrupted_block = block[:-5000] + bytes([block[-5000] ^ 1]) + block[-4999:]
    assert np.array_equal(
        codec.decode(corrupted_block, 600_000, 600_100), ids[600_000:600_100]
    )
    for invalid_block in (corrupted_block, block[:-4], block[:9]):
        with pytest.raises(CorruptBlockError):
            codec.decode(invalid_block)


def test_sample_corpus_round_trip(spark, sample_dir):
    expected = expected_token_layout(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    checksums = {
        doc_id: (*row[:3], zlib.crc32(row[3])) for doc_id, row in expected.items()
    }
    assert collect_by_doc_id(token_file_round_trip(spark, sample_dir)) == checksums


def test_reads_edge_case_documents_in_full_and_by_id_range(spark, odd_dataset):
    expected = expected_token_layout(EDGE_CASE_ROWS)
    assert collect_by_doc_id(read_token_files(spark, odd_dataset)) == expected
    rows_in_range = collect_by_doc_id(read_token_files(spark, odd_dataset, (5, 7)))
    assert rows_in_range == {doc_id: expected[doc_id] for doc_id in (5, 6, 7)}
    assert read_token_files(spark, odd_dataset, (100, 200)).isEmpty()


def test_part_files_are_ordered_by_doc_id(odd_dataset):
    part_files = sorted(Path(odd_dataset).glob("blocks/part=*/*.parquet"))
    block_doc_ids = [
        ids
        for file in part_files
        for ids in pq.ParquetFile(file).read()["doc_ids"].to_pylist()
    ]
    assert len(part_files) > 1 and sum(block_doc_ids, []) == list(
        deduplicate_texts(EDGE_CASE_ROWS)
    )


def test_write_raises_if_dataset_exists(spark, odd_dataset):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), odd_dataset, end_id=0)


def test_read_raises_on_missing_blocks_or_modified_block_metadata(
    spark, odd_dataset, tmp_path
):
    # Deliberately corrupted copies of the dataset.
    blocks_df = spark.read.parquet(f"{odd_dataset}/blocks")
    corrupted_dfs = {
        "lost": blocks_df.limit(0),
        "changed": blocks_df.withColumn("start", col("start") + 1),
    }
    for name, corrupted_df in corrupted_dfs.items():
        corrupted_df.write.parquet(str(tmp_path / name / "blocks"))
        shutil.copy(f"{odd_dataset}/manifest.json", tmp_path / name)
        with pytest.raises(
            (CorruptBlockError, PythonException), match="blocks|damaged"
        ):
            read_token_files(spark, str(tmp_path / name)).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
