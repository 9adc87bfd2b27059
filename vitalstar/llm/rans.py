"""Static range asymmetric numeral system (rANS) codec (Duda, 2013), interleaved (Giesen, 2014).

Token ``i`` of a block belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so each step processes one token per lane. The block layout, in
little-endian order, is

    header        token count (u64), lane count (u32), tokens per segment (u32)
    checkpoints   per segment: word offset (u64), CRC-32 of its token ids (u32), all lane states
    words         the encoded stream

Each segment can be decoded and verified independently, starting from its checkpoint.
"""

import struct
import zlib

import numpy as np

PRECISION = 20

_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 1024
_STEPS_PER_SEGMENT = 512
_HEADER_FORMAT = "<QII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the token ids that were written."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2**PRECISION``, giving every observed id a frequency of at least 1."""
    observed = counts > 0
    remaining = (1 << PRECISION) - int(observed.sum())
    if remaining < 0:
        raise ValueError(f"More than 2**{PRECISION} distinct ids cannot be coded")
    frequencies = observed + np.floor(counts / max(counts.sum(), 1) * remaining).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks of token ids using a static frequency table indexed by id."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._widths = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._widths) - self._widths
        self._id_at = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as a block. Every id must have a nonzero frequency."""
        ids = ids.astype("<u4")
        n_lanes = min(_MAX_LANES, len(ids) // _STEPS_PER_SEGMENT + 1)
        segment_size = n_lanes * _STEPS_PER_SEGMENT
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        streams = []
        for segment_idx in reversed(range(len(checkpoints))):
            segment = ids[segment_idx * segment_size : (segment_idx + 1) * segment_size]
            streams.insert(0, self._encode_segment(segment, states))
            checkpoints[segment_idx] = (0, zlib.crc32(segment), states)
        checkpoints["word"][1:] = np.cumsum([len(words) for words in streams[:-1]])
        buffers = [array.tobytes() for array in (checkpoints, *streams)]
        return b"".join(
            [struct.pack(_HEADER_FORMAT, len(ids), n_lanes, segment_size), *buffers]
        )

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the segments that cover them."""
        try:
            n_tokens, n_lanes, segment_size = struct.unpack_from(_HEADER_FORMAT, block)
            n_segments = -(-n_tokens // segment_size)
            checkpoints = np.frombuffer(
                block, _checkpoint_dtype(n_lanes), n_segments, _HEADER_BYTES
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes
            )
            ids = np.empty(n_tokens, "<u4")
            stop = n_tokens if stop is None else stop
            for segment_idx in range(start // segment_size, -(-stop // segment_size)):
                word_offset, checksum, states = checkpoints[segment_idx]
                segment = ids[
                    segment_idx * segment_size : (segment_idx + 1) * segment_size
                ]
                self._decode_segment(words[word_offset:], states.copy(), segment)
                if zlib.crc32(segment) != checksum:
                    raise ValueError(f"the checksum of segment {segment_idx} differs")
        except (struct.error, ArithmeticError, IndexError, ValueError) as exc:
            raise CorruptBlockError(f"A token block is damaged: {exc}") from exc
        return ids[start:stop]

    def _encode_segment(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ids in reverse, updating ``states`` in place, and return words in decode order."""
        indices = ids.astype(np.intp)
        n_lanes = len(states)
        freqs = self._widths.take(indices)
        cum_freqs = self._starts.take(indices)
        if not freqs.all():
            raise ValueError("An id has no frequency")
        state_limits = freqs << (63 - PRECISION)
        words = []
        for offset in reversed(range(0, len(ids), n_lanes)):
            step = slice(offset, offset + n_lanes)
            active = states[: len(ids) - offset]
            (overflow,) = (active >= state_limits[step]).nonzero()
            words.append(active[overflow])
            active[overflow] = words[-1] >> 32
            quotient, remainder = np.divmod(active, freqs[step])
            active[:] = (quotient << PRECISION) + remainder + cum_freqs[step]
        return np.concatenate(words[::-1]).astype("<u4")

    def _decode_segment(
        self, words: np.ndarray, states: np.ndarray, ids: np.ndarray
    ) -> None:
        """Decode one segment into ``ids``, updating ``states`` in place."""
        cursor, n_lanes = 0, len(states)
        for offset in range(0, len(ids), n_lanes):
            active = states[: len(ids) - offset]
            slots = active & ((1 << PRECISION) - 1)
            symbols = self._id_at.take(slots.view(np.int64)).astype(np.intp)
            ids[offset : offset + n_lanes] = symbols
            active[:] = (
                self._widths[symbols] * (active >> PRECISION)
                + slots
                - self._starts[symbols]
            )
            (underflow,) = (active < _STATE_LOWER_BOUND).nonzero()
            active[underflow] = (
                active[underflow] << 32 | words[cursor : cursor + len(underflow)]
            )
            cursor += len(underflow)


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
