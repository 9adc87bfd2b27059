"""Words of whole texts, for the code that runs inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from vitalstar.llm.arrays import lengths_to_offsets, mix64


class DictionaryEncodedWords(NamedTuple):
    """The words of several texts, end to end, as places in a list of the distinct ones."""

    labels: np.ndarray
    bounds: np.ndarray
    fingerprints: np.ndarray


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Lower-case A to Z, and take the runs of characters between ASCII white space."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = parts.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(flat).to_numpy() > 0
    words = flat.filter(is_word).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    return DictionaryEncodedWords(
        labels=words.indices.to_numpy(),
        bounds=lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        fingerprints=np.fromiter(
            map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        ),
    )


def extend_fingerprints(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprints of phrases with one more word each."""
    return mix64(phrases) + words
