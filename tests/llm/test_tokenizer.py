"""Tests that chunked encoding produces the same token ids as encoding the full text."""

import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import LONG_TEXT, reference_encode, tokenizer
from vitalstar.llm.tokenizer import TokenEncoder

FRAGMENTS = [*" \n\t\r.,!'|<>_-7aZéß×ªЖ \u0085 ́日🙂", "'s", "'ll", "<|endoftext|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder(spark)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=8))
def test_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_to_lists(encoder, texts) == [reference_encode(text) for text in texts]


def test_handles_one_and_two_byte_characters_at_split_boundaries(encoder):
    texts = [f"a{c}. {c}'s{c}\n\n{c} {c}!{c}  \n {c}" for c in map(chr, range(0x800))]
    assert encode_to_lists(encoder, texts) == [reference_encode(text) for text in texts]


def test_full_cache_does_not_affect_output(spark):
    encoder = TokenEncoder(spark, cache_bytes=1000)
    assert (
        encode_to_lists(encoder, [LONG_TEXT])
        == encode_to_lists(encoder, [LONG_TEXT])
        == [reference_encode(LONG_TEXT)]
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    name = "word_bpe_49k.json"
    text = "Some Words, and\nmore words."
    encoder = TokenEncoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert encode_to_lists(encoder, [text]) == [
        tokenizer(name).encode(text, add_special_tokens=False).ids
    ]
