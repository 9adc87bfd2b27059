"""Encode text with a ``tokenizers`` file, caching the ids of each distinct word per worker.

A byte-level tokenizer never merges a letter with the punctuation or whitespace after it. Texts can
therefore be split at those boundaries, and the concatenated ids of the segments exactly match those
of the whole text. Most segments repeat, so caching is several times faster than encoding them all.
"""

import json
import os
import re
import string
import struct
from codecs import charmap_decode
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vitalstar.llm.arrays import to_binary_array, flatten_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_ENTRY_BYTES = 120
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps each byte to a character; non-printable bytes map to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
_OTHER, _LETTER, _MARK, _SPACE, _NEWLINE = _KINDS = range(5)
# Pairs of adjacent character classes that no token spans.
_IS_SPLIT_BOUNDARY = np.zeros((len(_KINDS), len(_KINDS)), bool)
_IS_SPLIT_BOUNDARY[_LETTER, [_MARK, _SPACE, _NEWLINE]] = _IS_SPLIT_BOUNDARY[
    _MARK, [_SPACE, _NEWLINE]
] = True


class TokenEncoder:
    """Encodes texts inside Spark tasks, without adding special tokens.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Only
    the process that builds the encoder reads the file. Each worker caches about ``cache_bytes``.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, cache_bytes: int = 48 << 20
    ) -> None:
        tokenizer_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config_json = tokenizer_file.read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size: int = tokenizer.get_vocab_size()
        self._cache_bytes = cache_bytes
        self._kinds = _classify_characters(json.loads(config_json))
        # Workers reuse their copy of a broadcast value, so the cache persists across tasks.
        state = SimpleNamespace(tokenizer=tokenizer, cache={}, cached_bytes=0)
        self._worker = spark.sparkContext.broadcast(state)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids of non-null texts, and each text's offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._borders(data)
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        encoded_dictionary = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, segment_offsets = flatten_bytes(
            pa.array(encoded_dictionary, pa.large_binary()).take(segments.indices)
        )
        return (
            ids.view("<u4"),
            segment_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def encode_closed(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``end_id`` to every text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries by UTF-8 byte offset, including the end."""
        char_classes = np.pad(self._kinds[:0x80], (0, 0x80)).take(data)
        lead_indices = np.flatnonzero(
            (data[:-1] >> 5 == 0b110) & (data[1:] >> 6 == 0b10)
        )
        code_points = (data[lead_indices].astype(np.int64) & 0x1F) << 6 | data[
            lead_indices + 1
        ] & 0x3F
        char_classes[lead_indices] = char_classes[lead_indices + 1] = self._kinds[
            code_points
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPLIT_BOUNDARY.take(
            char_classes[:-1] * len(_KINDS) + char_classes[1:]
        )
        # A newline before a letter is always a separate token.
        newline_indices = np.flatnonzero(
            (char_classes[:-1] == _NEWLINE) & (char_classes[1:] == _LETTER)
        )
        is_boundary[newline_indices] = is_boundary[newline_indices + 1] = True
        return is_boundary

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        ids = list(map(self._worker.value.cache.get, segments))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        new_segments = [segments[index] for index in cache_misses]
        new_ids = self._tokenize(new_segments)
        for index, segment_ids in zip(cache_misses, new_ids):
            ids[index] = segment_ids
        self._remember(new_segments, new_ids)
        return ids

    def _tokenize(self, segments: list[bytes]) -> list[bytes]:
        """Encode segments as packed ids. Single Latin words skip byte-level pre-tokenization."""
        tokenizer = self._worker.value.tokenizer
        is_byte_level = self._kinds.any()
        tokenize_word = tokenizer.model.tokenize
        encoded = []
        for segment in segments:
            text = segment.decode(errors="replace")
            if is_byte_level and _LATIN_WORD_PATTERN.fullmatch(text):
                ids = [
                    token.id
                    for token in tokenize_word(
                        charmap_decode(segment, "strict", _BYTE_LEVEL_ALPHABET)[0]
                    )
                ]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            encoded.append(struct.pack(f"<{len(ids)}I", *ids))
        return encoded

    def _remember(self, segments: list[bytes], ids: list[bytes]) -> None:
        """Cache new segments. When full, evict the newest quarter, which holds the rarest words."""
        state = self._worker.value
        state.cache.update(zip(segments, ids))
        state.cached_bytes += sum(map(len, chain(segments, ids))) + _ENTRY_BYTES * len(
            segments
        )
        if state.cached_bytes > self._cache_bytes:
            while 4 * state.cached_bytes > 3 * self._cache_bytes:
                state.cached_bytes -= (
                    sum(map(len, state.cache.popitem())) + _ENTRY_BYTES
                )


def _classify_characters(config: dict) -> np.ndarray:
    """Classify each one- or two-byte UTF-8 character. Texts are never split next to ``_OTHER``.

    If the tokenizer may use different splitting rules, every character is classed as ``_OTHER``.
    """
    char_classes = np.full(0x800, _OTHER, np.uint8)
    added_tokens = config.get("added_tokens", ())
    if _uses_byte_level_splitting(config) and all(map(_is_bracketed, added_tokens)):
        reserved_chars = set("".join(token["content"] for token in added_tokens))
        char_classes[
            [
                code_point
                for code_point in range(len(char_classes))
                if chr(code_point).isalpha()
            ]
        ] = _LETTER
        char_classes[
            [ord(char) for char in string.punctuation if char not in reserved_chars]
        ] = _MARK
        char_classes[ord(" ")], char_classes[ord("\n")] = _SPACE, _NEWLINE
    return char_classes


def _uses_byte_level_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


def _is_bracketed(token: dict) -> bool:
    """Return whether an added token has the form ``<name>`` and matches regardless of context."""
    content = token["content"]
    ignores_context = not (token["lstrip"] or token["rstrip"] or token["single_word"])
    return (
        ignores_context
        and content[0] + content[-1] == "<>"
        and content.split() == [content]
    )
