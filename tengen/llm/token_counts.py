"""Map-side token counting for byte-level BPE, using a two-tier lookup.

Tokens never span pre-tokens (a word with its leading space, a number, or a run of punctuation or whitespace), so a
text's token count is the sum of its pre-tokens' token counts. Pre-tokens are identified by 64-bit hashes.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tengen.llm.arrays import sizes_to_offsets, row_sums, span_hashes
from tengen.llm.tasks import PerWorker, map_texts, slice_batches, utf8_texts
from tengen.llm.tokenization import load_tokenizer, read_tokenizer_definition

_CACHE_SLOTS = 1 << 22

# Byte classes. The first four are ASCII. _VISIBLE is the lead byte of a non-ASCII character that cannot be whitespace.
_LETTER, _DIGIT, _SYMBOL, _APOSTROPHE, _VISIBLE, _SPACE, _UNKNOWN = range(7)
_KIND_PATTERNS = {
    _LETTER: rb"[A-Za-z]",
    _DIGIT: rb"[0-9]",
    _APOSTROPHE: rb"'",
    _SYMBOL: rb"[!-~]",
    _SPACE: rb"[\t-\r ]",
    _VISIBLE: rb"[\xC3-\xE0\xE4-\xF4]",
}
_KINDS = bytes(
    next(
        (
            kind
            for kind, pattern in _KIND_PATTERNS.items()
            if re.match(pattern, bytes([byte]))
        ),
        _UNKNOWN,
    )
    for byte in range(256)
)
# Byte classes that start a new pre-token after each class. A letter after an apostrophe may continue it, as in "'ll".
_BREAKS = {
    _LETTER: (_DIGIT, _SYMBOL, _APOSTROPHE, _SPACE),
    _DIGIT: (_LETTER, _SYMBOL, _APOSTROPHE, _SPACE),
    _SYMBOL: (_LETTER, _DIGIT, _SPACE),
    _APOSTROPHE: (_DIGIT, _SPACE),
}
_IS_BREAK = bytes(pair % 8 in _BREAKS.get(pair // 8, ()) for pair in range(256))


def _pre_token_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be pre-token boundaries.

    Spans that would need Unicode tables to split are left intact for the tokenizer to handle.
    """
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    # Split off the last whitespace before a word. A plain space prefixes the word; any other is its own pre-token.
    is_last_space = (
        (kinds[:-1] == _SPACE) & (kinds[1:] <= _VISIBLE) & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] |= is_last_space & (
        np.frombuffer(data, np.uint8)[:-1] != ord(" ")
    )
    is_boundary[1:-1] |= np.frombuffer(
        (kinds[:-1] * 8 + kinds[1:]).tobytes().translate(_IS_BREAK), bool
    )
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class _LengthTable:
    """A direct-mapped hash table of pre-token lengths. On a collision, the newer key evicts the older one."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def empty(cls, n_slots: int) -> "_LengthTable":
        n_slots = 1 << (n_slots - 1).bit_length()
        return cls(np.zeros(n_slots, np.uint64), np.zeros(n_slots, np.int32))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.keys) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the length for each key, or 0 on a miss."""
        slots = self._slots(keys)
        return self.lengths[slots] * (self.keys[slots] == keys)

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        """Store the lengths. If several of the given keys map to the same slot, keep the first."""
        slots, first_idx = np.unique(self._slots(keys), return_index=True)
        self.keys[slots], self.lengths[slots] = keys[first_idx], lengths[first_idx]


class _TokenCounter:
    """Looks up pre-tokens in the frequent pre-token table, then in a local cache, and tokenizes any misses."""

    def __init__(
        self, definition: str, frequent_keys: np.ndarray, frequent_lengths: np.ndarray
    ) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._frequent = _LengthTable(frequent_keys, frequent_lengths)
        self._cache = _LengthTable.empty(_CACHE_SLOTS)
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or rb"(?!)"
        )

    def pre_tokens(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pre-token hashes, their token counts and per-text offsets. Texts must not contain special tokens."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        bounds = _pre_token_boundaries(data, text_offsets)
        keys = span_hashes(data, bounds[:-1], np.diff(bounds))
        lengths = self._frequent.get(keys)
        rare_idx = np.flatnonzero(lengths == 0)
        lengths[rare_idx] = self._cache.get(keys[rare_idx])

        miss_idx = rare_idx[lengths[rare_idx] == 0]
        new_keys, first_idx, inverse_idx = np.unique(
            keys[miss_idx], return_index=True, return_inverse=True
        )
        spans = zip(
            bounds[miss_idx[first_idx]].tolist(),
            bounds[miss_idx[first_idx] + 1].tolist(),
            strict=True,
        )
        strings = [data[start:end].decode(errors="replace") for start, end in spans]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        new_lengths = np.fromiter(map(len, encodings), np.int32)
        self._cache.put(new_keys, new_lengths)
        lengths[miss_idx] = new_lengths[inverse_idx]
        return keys, lengths, np.searchsorted(bounds, text_offsets)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Count the tokens in each text. A special token counts as one and splits the surrounding text."""
        split_texts = [self._special.split(text) for text in texts]
        _, lengths, offsets = self.pre_tokens(
            [part for parts in split_texts for part in parts]
        )
        return (
            row_sums(
                row_sums(lengths, offsets) + 1,
                sizes_to_offsets([len(parts) for parts in split_texts]),
            )
            - 1
        )


def _require_byte_level(definition: str) -> None:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    uses_context = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or uses_context
    ):
        raise ValueError(
            "Counting needs a byte-level tokenizer that neither normalises text nor adds or strips spaces"
        )


def _build_frequent_length_table(
    documents: DataFrame, definition: str, sample_size: int, max_entries: int
) -> _LengthTable:
    """Build a lookup table of token counts for the most frequent pre-tokens in a bounded sample."""
    empty_table = _LengthTable.empty(1)

    def find_most_frequent(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _TokenCounter(definition, empty_table.keys, empty_table.lengths)
        top_k = pd.DataFrame({"key": [], "length": [], "n": []}, dtype=np.int64)
        for batch in slice_batches(batches, "text", 4 << 20):
            keys, lengths, _ = counter.pre_tokens(utf8_texts(batch["text"]))
            combined = pd.concat(
                [
                    top_k,
                    pd.DataFrame(
                        {"key": keys.view(np.int64), "length": lengths, "n": 1}
                    ),
                ]
            )
            totals = combined.groupby("key", as_index=False, sort=False).agg(
                {"length": "first", "n": "sum"}
            )
            top_k = totals.sort_values("n", ascending=False).head(max_entries)
        yield pa.RecordBatch.from_pandas(
            top_k.loc[top_k["n"] > 1, ["key", "length"]], preserve_index=False
        )

    fraction = min(1.0, sample_size / max(documents.count(), 1))
    sample = (
        documents.select(col("text").cast("string"))
        .sample(fraction, seed=0)
        .limit(sample_size)
    )
    entries = sample.mapInArrow(find_most_frequent, "key long, length long").toArrow()
    table = _LengthTable.empty(4 * len(entries) + 1)
    table.put(entries["key"].to_numpy().view(np.uint64), entries["length"].to_numpy())
    return table


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    sample_size: int = 2_000,
    max_frequent: int = 200_000,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)``, matching the tokenizer's full-text count with no special tokens added.

    The broadcast table holds up to ``max_frequent`` pre-tokens, taken from up to ``sample_size`` texts. Both settings
    affect only performance, since workers tokenize anything missing from the table. Pre-tokens are never shuffled.

    Every row gets a result, including those with null or duplicate ids. Null or empty text has zero bytes and tokens.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    _require_byte_level(definition)
    frequent = _build_frequent_length_table(
        documents, definition, sample_size, max_frequent
    )
    counter = PerWorker(
        documents.sparkSession,
        _TokenCounter,
        definition,
        frequent.keys,
        frequent.lengths,
    )

    def count_bytes_and_tokens(texts: list[bytes]) -> tuple[list[int], np.ndarray]:
        return [len(text) for text in texts], counter.get().count(texts)

    return map_texts(documents, count_bytes_and_tokens, "n_bytes long, n_tokens long")
