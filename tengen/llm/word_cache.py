"""A size-limited cache of word encodings with vectorised batch lookups."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tengen.llm.arrays import binary_hashes, from_binary_array

_MAX_BYTES = 24 << 20
_N_SLOTS = 1 << 22


class _ByteStringBuffer:
    """An append-only list of byte strings backed by one contiguous buffer."""

    def __init__(self, strings: pa.Array) -> None:
        self.data = bytearray()
        self._bounds = array("q", [0])
        self.extend(strings)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = from_binary_array(strings, "u1")
        self._bounds.frombytes((offsets[1:] + len(self.data)).tobytes())
        self.data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        ).take(indices)


class WordCache:
    """A direct-mapped cache that compares full words to detect hash collisions. Empty slots point to entry 0."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self._encode = encode
        self._words = _ByteStringBuffer(pa.array([b""]))
        self._encodings = _ByteStringBuffer(pa.array([encode(b"")]))
        self._was_reused = np.zeros(1, bool)
        self._entries = np.zeros(_N_SLOTS, np.int32)

    def _forget_unused(self) -> None:
        """Evict entries that have had no cache hit since the previous eviction."""
        self._was_reused[0] = True
        retained_indices = np.flatnonzero(self._was_reused)
        self._entries = (
            (np.cumsum(self._was_reused, dtype=np.int32) - 1) * self._was_reused
        )[self._entries]
        self._words, self._encodings = _ByteStringBuffer(
            self._words.take(retained_indices)
        ), _ByteStringBuffer(self._encodings.take(retained_indices))
        self._was_reused = np.zeros(len(retained_indices), bool)

    def encodings(self, words: pa.Array) -> pa.Array:
        """Return the encoding of each word, encoding and caching any misses. ``words`` must be distinct."""
        if len(self._words.data) + len(self._encodings.data) > _MAX_BYTES:
            self._forget_unused()
        slots = binary_hashes(words).view(np.int64) & (_N_SLOTS - 1)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        self._was_reused[entries[~is_miss]] = True

        new_words = words.filter(is_miss)
        entries[is_miss] = self._entries[slots[is_miss]] = len(
            self._was_reused
        ) + np.arange(len(new_words))
        self._words.extend(new_words)
        self._encodings.extend(
            pa.array(
                list(map(self._encode, new_words.to_numpy(zero_copy_only=False))),
                pa.binary(),
            )
        )
        self._was_reused = np.append(self._was_reused, np.zeros(len(new_words), bool))
        return self._encodings.take(entries)
