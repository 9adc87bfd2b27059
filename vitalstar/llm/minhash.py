"""Executor-side helpers for shingling, MinHash signatures and LSH banding.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017). Shingles are identified by 64-bit fingerprints.
"""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vitalstar.llm.arrays import lengths_to_offsets, mix64, offsets_to_segment_ids
from vitalstar.llm.words import extend_fingerprints, split_words


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingles, stored as a flat array with per-text offsets."""

    shingles: np.ndarray
    bounds: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one view of the shingle array per text."""
        return [
            self.shingles[start:end] for start, end in pairwise(self.bounds.tolist())
        ]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build shingles of ``shingle_size`` words. Shorter texts get one; texts with no words, none."""
    words = split_words(texts)
    tokens = words.fingerprints[words.labels]
    lengths = np.diff(words.bounds)
    remaining_tokens = np.repeat(words.bounds[1:], lengths) - np.arange(len(tokens))
    hashes = tokens
    for shift in range(1, shingle_size):
        hashes = np.where(
            remaining_tokens > shift,
            extend_fingerprints(hashes, np.roll(tokens, -shift)),
            hashes,
        )
    is_start = remaining_tokens >= np.repeat(np.minimum(lengths, shingle_size), lengths)
    raw_sets = ShingleSets(
        mix64(hashes[is_start]), lengths_to_offsets(is_start)[words.bounds]
    )
    for text_shingles in raw_sets.each():
        text_shingles.sort()
    is_first = raw_sets.shingles != np.roll(raw_sets.shingles, 1)
    is_first[raw_sets.bounds[:-1][lengths > 0]] = True
    return ShingleSets(
        raw_sets.shingles[is_first], lengths_to_offsets(is_first)[raw_sets.bounds]
    )


def compute_signatures(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute one MinHash signature per set: its minimum in each of ``num_bins`` equal hash ranges.

    Empty sets get all zeros. Each empty bin is densified by following its own hashed probe
    sequence, shared across sets, and copying from the first non-empty bin. The probability that
    two signatures match in a bin then equals the Jaccard similarity of their sets.
    """
    shingle_bins = ((sets.shingles >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
    slots = offsets_to_segment_ids(sets.bounds) * num_bins + shingle_bins
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    signatures = np.zeros((len(sets.bounds) - 1) * num_bins, np.uint64)
    is_filled = np.zeros(len(signatures), bool)
    signatures[slots[min_indices]], is_filled[slots[min_indices]] = (
        sets.shingles[min_indices],
        True,
    )

    empty_slots = np.flatnonzero(
        ~is_filled & np.repeat(np.diff(sets.bounds) > 0, num_bins)
    )
    empty_bins = empty_slots % num_bins
    for attempt in count(1):
        if not len(empty_slots):
            return signatures.reshape(-1, num_bins)
        probe_bins = (
            mix64(np.arange(num_bins, dtype=np.uint64) + np.uint64(attempt * num_bins))
            % num_bins
        )
        probe_slots = empty_slots - empty_bins + probe_bins.view(np.int64)[empty_bins]
        is_hit = is_filled[probe_slots]
        signatures[empty_slots[is_hit]] = signatures[probe_slots[is_hit]]
        empty_slots = empty_slots[~is_hit]
        empty_bins = empty_bins[~is_hit]


def compute_lsh_buckets(
    sets: ShingleSets, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one LSH bucket key per set and band. Sets share a key if the entire band matches."""
    banded_signatures = compute_signatures(sets, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    bucket_keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        bucket_keys = extend_fingerprints(bucket_keys, banded_signatures[:, :, row])
    return bucket_keys.view(np.int64)
