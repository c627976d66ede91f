"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved coders (Giesen, 2014).

Token ``i`` of a block is assigned to lane ``i mod n_lanes``. Each lane has a 64-bit coder state and all lanes share
one stream of 32-bit words, so a whole row of tokens is coded with a few vectorised operations.

Block layout (little-endian)::

    header       "rANS", n_tokens, n_lanes, segment_tokens (32 bits each)
    checkpoints  per segment: first word offset, CRC-32 of its ids (32 bits each), state of every lane
    words        encoded stream
    checksum     CRC-32 of all the above
"""

import struct
import zlib

import numpy as np

_MAGIC = b"rANS"
_HEADER = "<4sIII"
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 2048
_ROWS_PER_SEGMENT = 256


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every observed id gets a frequency of at least 1."""
    n_present = int(np.count_nonzero(counts))
    total = 1 << max(20, n_present.bit_length() + 3)
    frequencies = (counts / max(counts.sum(), 1) * (total - n_present)).astype(
        np.int64
    ) + (counts > 0)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("crc32", "<u4"), ("states", "<u8", (n_lanes,))]
    )


class BlockCoder:
    """Encodes and decodes independent blocks of token ids using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies
        self._first_slots = np.cumsum(frequencies) - frequencies
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._bits = len(self._id_of_slot).bit_length() - 1

    def _encode_segment(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ids into ``states`` in place, last row first. Return the renormalisation words in decoding order."""
        frequencies = self._frequencies[ids]
        first_slots = self._first_slots[ids]
        if not frequencies.all():
            raise ValueError("An id is missing from the table of frequencies")
        words = []
        for start in reversed(range(0, len(ids), len(states))):
            frequency = frequencies[start : start + len(states)]
            state = states[: len(frequency)]
            overflow_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[overflow_lanes].astype("<u4"))
            state[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits)
                + remainder
                + first_slots[start : start + len(states)]
            )
        return np.concatenate(words[::-1])

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a non-empty array of token ids as a single block."""
        n_lanes = min(_MAX_LANES, -(-len(ids) // _ROWS_PER_SEGMENT))
        segment_tokens = n_lanes * _ROWS_PER_SEGMENT
        checkpoints = np.zeros(
            -(-len(ids) // segment_tokens), _checkpoint_dtype(n_lanes)
        )
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
        streams = []
        for segment_idx in reversed(range(len(checkpoints))):
            segment = ids[
                segment_idx * segment_tokens : (segment_idx + 1) * segment_tokens
            ]
            streams.insert(0, self._encode_segment(segment.astype(np.intp), states))
            checkpoints[segment_idx] = 0, zlib.crc32(segment.astype("<u4")), states
        checkpoints["first_word"][1:] = np.cumsum(
            [len(words) for words in streams[:-1]]
        )
        header = struct.pack(_HEADER, _MAGIC, len(ids), n_lanes, segment_tokens)
        body = b"".join([header, checkpoints.tobytes(), *streams])
        return body + struct.pack("<I", zlib.crc32(body))

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        states = checkpoint["states"].astype(np.int64)
        word_offset = int(checkpoint["first_word"])
        ids = np.empty(n_tokens, "<u4")
        for start in range(0, n_tokens, len(states)):
            state = states[: n_tokens - start]
            slot = state & (len(self._id_of_slot) - 1)
            ids[start : start + len(state)] = row = self._id_of_slot[slot].astype(
                np.intp
            )
            state[:] = (
                self._frequencies[row] * (state >> self._bits)
                + slot
                - self._first_slots[row]
            )
            refill_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[refill_lanes] = (
                state[refill_lanes] << 32
                | words[word_offset : word_offset + len(refill_lanes)]
            )
            word_offset += len(refill_lanes)
        if zlib.crc32(ids) != checkpoint["crc32"]:
            raise ValueError(
                "Decoded ids fail their checksum: the block was written with other frequencies"
            )
        return ids

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode all token ids in a block, or a non-empty range of them using the nearest preceding checkpoint."""
        body = memoryview(block)[:-4]
        if block[:4] != _MAGIC or struct.pack("<I", zlib.crc32(body)) != block[-4:]:
            raise ValueError("A block of token ids is damaged")
        _, n_tokens, n_lanes, size = struct.unpack_from(_HEADER, body)
        stop = n_tokens if stop is None else min(stop, n_tokens)
        checkpoints = np.frombuffer(
            body,
            _checkpoint_dtype(n_lanes),
            -(-n_tokens // size),
            struct.calcsize(_HEADER),
        )
        words = np.frombuffer(
            body[struct.calcsize(_HEADER) + checkpoints.nbytes :], "<u4"
        )
        offsets = range(start - start % size, stop, size)
        segments = [
            self._decode_segment(
                checkpoints[pos // size], words, min(size, n_tokens - pos)
            )
            for pos in offsets
        ]
        return np.concatenate(segments)[start - offsets.start : stop - offsets.start]
