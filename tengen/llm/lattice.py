"""Batched segmentation lattices over a subword vocabulary (Kudo, 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tengen.llm.arrays import from_binary_array, positions_in_rows

# Natural-log penalty for an out-of-vocabulary byte, relative to the rarest piece.
_FALLBACK_PENALTY = 2.0


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with their natural log probabilities.

    A space marks the start of a word. Every single byte is included as a piece.
    """

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from log scores, adding byte fallback pieces and normalising the probabilities."""
        fallback_score = min(scores.values(), default=0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)} | scores
        values = np.array(list(scores.values()), float)
        return cls(list(scores), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model, skipping control, unknown and byte pieces.

        Unigram model scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = pd.Series([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log(scores.rank(ascending=False))
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls.from_scores(dict(zip(pieces, scores, strict=True)))


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of words. Nodes are byte positions and edges are piece occurrences.

    Edges are sorted by start offset within their word. ``steps`` holds the slice of edges for each offset, so each
    step of a forward or backward pass is vectorised across all words.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: list[slice]
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    def _path_sums(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        from_nodes, to_nodes = (
            (self.sources, self.targets) if forward else (self.targets, self.sources)
        )
        log_sums = np.full(self.last_nodes[-1] + 1, -np.inf)
        log_sums[self.first_nodes if forward else self.last_nodes] = 0
        for step in self.steps if forward else reversed(self.steps):
            np.logaddexp.at(
                log_sums, to_nodes[step], log_sums[from_nodes[step]] + weights[step]
            )
        return log_sums

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log marginal probability over all segmentations with the forward algorithm."""
        return self._path_sums(log_probabilities[self.pieces], forward=True)[
            self.last_nodes
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count, weighted by ``word_counts``, with the forward-backward algorithm."""
        weights = log_probabilities[self.pieces]
        log_alpha = self._path_sums(weights, forward=True)
        log_beta = self._path_sums(weights, forward=False)
        log_scale = np.repeat(
            np.log(word_counts) - log_alpha[self.last_nodes],
            self.last_nodes - self.first_nodes + 1,
        )
        edge_counts = np.exp(
            (log_alpha + log_scale)[self.sources] + weights + log_beta[self.targets]
        )
        return np.bincount(self.pieces, edge_counts, len(log_probabilities))


class PieceTrie:
    """A byte trie that matches all pieces at every offset in a batch of words, one trie level at a time."""

    def __init__(self, pieces: list[bytes]) -> None:
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 512 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._moves = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the segmentation lattice for the words, prefixing each with a space."""
        data, bounds = from_binary_array(words, "u1")
        sizes = np.diff(bounds) + 2
        # End each word with the sentinel 256, which no piece contains, so edges cannot cross word boundaries.
        delimiters = np.tile([ord(" "), 256], len(words))
        symbols = np.insert(
            data.astype(np.int64),
            np.column_stack([bounds[:-1], bounds[1:]]).ravel(),
            delimiters,
        )
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        edges = []
        while len(starts):
            nodes = (
                self._moves.get_indexer(nodes * 512 + symbols[starts + len(edges)]) + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            is_terminal = self._piece_at[nodes] >= 0
            edges.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + len(edges) + 1,
                    self._piece_at[nodes[is_terminal]],
                )
            )
        sources, targets, pieces = map(np.concatenate, zip(*edges, strict=True))

        offsets = positions_in_rows(sizes).astype(np.min_scalar_type(sizes.max()))[
            sources
        ]
        order = np.argsort(offsets, kind="stable")
        steps = [
            slice(*span)
            for span in pairwise([0, *np.cumsum(np.bincount(offsets)).tolist()])
        ]
        last_nodes = np.cumsum(sizes) - 1
        return Lattice(
            sources[order],
            targets[order],
            pieces[order],
            steps,
            last_nodes - sizes + 1,
            last_nodes,
        )
