"""Text fingerprinting using content-defined chunking with FastCDC's normalised gear hashing (Xia et al., 2016).

A chunk boundary depends only on the preceding 16 bytes. An insertion therefore changes only nearby chunks,
regardless of how far it shifts the rest of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    lit,
    sha2,
    size,
    to_json,
    try_divide,
)

from tengen.llm.arrays import sizes_to_offsets, random_bits, span_hashes
from tengen.llm.tasks import map_texts, make_text_udf

_WINDOW_BYTES = 16
_GEAR_TABLE = random_bits(256).astype(np.uint16)
_LENGTH_MASK = 0xFFFF


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 16-bit rolling hash ``2 * hash + gear[byte]`` at each byte by repeatedly doubling the window."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker. Sizes are in bytes; a boundary becomes four times as likely after ``normal_size``."""

    min_size: int = 16
    normal_size: int = 32
    max_size: int = 256

    def __post_init__(self) -> None:
        if (
            not _WINDOW_BYTES
            <= self.min_size
            <= self.normal_size
            <= self.max_size
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must ascend, from {_WINDOW_BYTES} to {_LENGTH_MASK} bytes"
            )

    def chunk_ends(self, data: bytes, text_bounds: list[int]) -> Iterator[int]:
        """Yield the end offset of each chunk in a buffer of concatenated texts."""
        hashes = gear_hashes(data)
        base_threshold = (1 << _WINDOW_BYTES) // self.normal_size
        strict_mask = (hashes < base_threshold // 2).tobytes()
        loose_mask = (hashes < base_threshold * 2).tobytes()
        min_offset = self.min_size - 1
        normal_size = self.normal_size
        max_size = self.max_size
        for start, end in pairwise(text_bounds):
            while start < end:
                start = (
                    strict_mask.find(1, start + min_offset, start + normal_size) + 1
                    or loose_mask.find(1, start + normal_size, start + max_size) + 1
                    or start + max_size
                )
                yield min(start, end)

    def fingerprints(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct chunks, packed as a hash (high 48 bits) and a length (low 16 bits)."""
        data = b"".join(texts)
        text_bounds = sizes_to_offsets([len(text) for text in texts])
        chunk_bounds = np.array([0, *self.chunk_ends(data, text_bounds.tolist())])
        lengths = np.diff(chunk_bounds)
        chunks = (
            span_hashes(data, chunk_bounds[:-1], lengths).view(np.int64) & ~_LENGTH_MASK
            | lengths
        )
        sorted_chunks = map(
            np.sort, np.split(chunks, np.searchsorted(chunk_bounds, text_bounds[1:-1]))
        )
        return [
            np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_chunks
        ]


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Compute a deterministic text fingerprint as an array of longs. Null or empty text produces an empty array."""
    return make_text_udf(chunker.fingerprints, "array<long>")(text)


def fingerprint_documents(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, including null or duplicate ids, without a shuffle."""
    return map_texts(
        documents,
        lambda texts: [chunker.fingerprints(texts)],
        "fingerprint array<long>",
    )


def covered_bytes(chunks: Column) -> Column:
    """Return the total length in bytes of the chunks in a fingerprint."""
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the length-weighted fraction of the chunks in ``query`` that also appear in ``reference``.

    An empty query scores 1 against an empty reference, and 0 otherwise.
    """
    ratio = try_divide(
        covered_bytes(array_intersect(query, reference)), covered_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def fingerprint_digest(chunks: Column) -> Column:
    """Return the SHA-256 hex digest of a fingerprint."""
    return sha2(to_json(chunks), 256)
