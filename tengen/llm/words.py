"""Vectorised word splitting for batches of texts, with words stored as spans of a shared buffer."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tengen.llm.arrays import to_binary_array, sizes_to_offsets, span_hashes


def make_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps bytes in a regex character class to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Tables for splitting on ASCII whitespace only, and on any non-alphanumeric ASCII character.
WHITESPACE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class WordBatch:
    """Word spans for a batch. Text ``i`` starts at ``data[text_starts[i]]`` and has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(np.frombuffer(self.data, np.uint8), offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def byte_range(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the UTF-8 byte range of words ``[start_word, end_word)``, relative to the start of the text."""
        word_offset = self.bounds[text_index]
        text_start = self.text_starts[text_index]
        return int(self.starts[word_offset + start_word] - text_start), int(
            self.ends[word_offset + end_word - 1] - text_start
        )


def split_words(
    texts: list[bytes], translation_table: bytes, punctuation: bytes = b""
) -> WordBatch:
    """Apply a byte translation table and split the texts on spaces. Each ``punctuation`` byte is a separate word."""
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    if punctuation:
        is_punct = np.frombuffer(
            data.translate(bytes(byte in punctuation for byte in range(256))), bool
        )
        is_boundary = (in_word[1:] != in_word[:-1]) | is_punct[1:] | is_punct[:-1]
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    else:
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return WordBatch(
        data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
    )
