"""Utilities for ragged arrays (stored as flat values plus row offsets) and 64-bit hashing."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_rows(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary_array(rows: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary array into flat values of the given dtype and their row offsets."""
    rows = rows.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset
    )
    values = np.frombuffer(
        memoryview(data_buffer or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_bits(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed 64-bit pseudo-random sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading it in 8-byte words."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (
        mix64(words[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_span_indices = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_span_indices] - 1) // 8
    span_indices = np.repeat(long_span_indices, n_tail_words)
    byte_offsets = 8 * (positions_in_rows(n_tail_words) + 1)
    tail_words = (
        words[starts[span_indices] + byte_offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(tail_words) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def binary_hashes(rows: pa.Array) -> np.ndarray:
    """Hash each row of an Arrow binary array with ``span_hashes``."""
    data, offsets = from_binary_array(rows, "u1")
    return span_hashes(data.tobytes(), offsets[:-1], np.diff(offsets))
