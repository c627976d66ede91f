"""Shingling, half-keys for tensored MinHash banding, and exact Jaccard verification within a block of sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tengen.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    to_list_array,
    mix64,
    random_bits,
)
from tengen.llm.words import WHITESPACE_TABLE, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    A half-key combines ``half_size`` minhashes, and each pair of the ``m`` half-keys forms the key of one LSH table
    (Andoni and Indyk, 2006). The defaults give 378 tables of 8 minhashes from 112 minhashes instead of 3,024. ``m`` is
    the smallest value for which a pair exactly at the threshold shares no key with probability below ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_size: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.half_size) < 1
            or not 0 < self.threshold <= 1
            or self.miss_rate <= 0
        ):
            raise ValueError(
                "Sizes and the miss rate must be positive, and the threshold above 0 and up to 1"
            )

    @property
    def n_halves(self) -> int:
        """The number of half-keys."""
        p_match = self.threshold**self.half_size
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) < self.miss_rate
        )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A too-short text's words form one shingle."""
        words = split_words(texts, WHITESPACE_TABLE)
        word_hashes = words.hashes()
        ngram_hashes = [word_hashes]
        for size in range(1, self.shingle_words):
            ngram_hashes.append(
                mix64(ngram_hashes[-1][:-1] * GOLDEN_RATIO_64 + word_hashes[size:])
            )
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            size = max(1, min(self.shingle_words, end - start))
            shingles = np.sort(ngram_hashes[size - 1][start : end - size + 1])
            sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
        return sets

    def signatures(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """Return each text's shingle set size, 128-bit set digest, and half-keys (empty if it has no words)."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets).astype(np.uint32) | 1
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = random_bits(self.n_halves * self.half_size).astype(np.uint32) | 1
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        half_keys = random_bits(self.n_halves)[:, None]
        for minhash_chunk in np.split(minhashes, self.half_size):
            half_keys = mix64(half_keys + minhash_chunk)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            sizes,
            digests,
            to_list_array(
                half_keys.T.ravel().view(np.int64),
                sizes_to_offsets((sizes > 0) * self.n_halves),
            ),
        )

    def links(
        self, texts: list[bytes], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of similar texts, verified by exact Jaccard, as a spanning forest over the components.

        ``labels`` assigns each text to its known connected component. The Hamming distance between two parity bitmaps
        is a lower bound on the size of the sets' symmetric difference, which prunes most pairs with no false negatives.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = _parity_bitmaps(sets)
        labels = labels.copy()
        numer, denom = (
            Fraction(str(self.threshold))
            .limit_denominator(1_000_000)
            .as_integer_ratio()
        )
        for right in range(1, len(sets)):
            unlinked = np.flatnonzero(labels[:right] != labels[right])
            distances = np.bitwise_count(bitmaps[unlinked] ^ bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            candidates = unlinked[
                distances * (denom + numer)
                <= (sizes[unlinked] + sizes[right]) * (denom - numer)
            ]
            while len(candidates):
                left, candidates = candidates[0], candidates[1:]
                n_common = len(
                    np.intersect1d(sets[left], sets[right], assume_unique=True)
                )
                if (
                    n_common
                    and n_common * denom
                    >= (sizes[left] + sizes[right] - n_common) * numer
                ):
                    yield int(left), right
                    labels[labels == labels[right]] = labels[left]
                    candidates = candidates[labels[candidates] != labels[right]]


def _parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap row per set, where each shingle flips one bit. Allocates about eight bits per shingle."""
    shingles = np.concatenate(sets)
    n_words = 1 + len(shingles) // (8 * len(sets))
    row_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    word_indices = row_indices * n_words + ((shingles >> 32) * n_words >> 32).view(
        np.int64
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(len(sets), n_words)
