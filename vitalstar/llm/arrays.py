"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

BLOCK_BYTES = 1 << 21


def blocks(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, into blocks of about ``limit`` bytes of string or binary columns.

    Each block ends with the row that reaches the limit, so a task's memory usage depends on its
    largest row, not on its partition size or on earlier tasks run by the same worker.
    """
    _release_unused_memory()
    pending, remaining_bytes = [], limit
    for batch in batches:
        sizes = [pc.binary_length(batch[column]).to_numpy() for column in columns]
        end_offsets = np.cumsum(np.sum(sizes, axis=0, dtype=np.int64) + 1)
        first_row, consumed_bytes = 0, 0
        while (
            last_row := int(
                np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)
            )
        ) < len(batch):
            yield pa.concat_batches([*pending, batch[first_row : last_row + 1]])
            pending = []
            remaining_bytes = limit
            first_row = last_row + 1
            consumed_bytes = end_offsets[last_row]
        if first_row < len(batch):
            pending.append(batch[first_row:])
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused memory to the OS and switch Arrow to the system allocator that NumPy uses.

    Workers are reused across tasks, and separate allocators would each retain their peak memory.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``values`` between consecutive offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start .. start + length - 1`` of each range."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers for a shuffle, using byte-plane splitting and Zstandard."""
    dtype = np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    planes = values.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T.copy()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    compressed_planes = [
        compressor.compress(plane) + compressor.flush(flush_mode) for plane in planes
    ]
    return b"".join([bytes([dtype.itemsize]), *compressed_planes, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_ints` to unsigned 64-bit integers."""
    byte_width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        byte_width, -1
    )
    return (
        np.stack(planes, axis=1)
        .view(f"<u{byte_width}")
        .ravel()
        .astype(np.uint64, copy=False)
    )


def compress_sorted_ints(values: np.ndarray) -> bytes:
    """Compress ascending unsigned integers using delta encoding."""
    return compress_ints(np.diff(values, prepend=np.uint64(0)))


def decompress_sorted_ints(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_sorted_ints`."""
    return np.cumsum(unpack(packed), dtype=np.uint64)


def lookup_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys found in ascending ``sorted_keys``, and their indices in it."""
    indices = np.searchsorted(sorted_keys, query_keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == query_keys[found]
    return found, indices[found]
