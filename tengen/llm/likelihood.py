"""Document likelihood under a unigram subword model, summed over all segmentations.

Pieces never cross whitespace, so a document's lattice is the concatenation of its word lattices and its marginal
probability is the product of theirs. The forward algorithm therefore runs only once per distinct word in the corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, zeroifnull

from tengen.llm.arrays import binary_hashes
from tengen.llm.lattice import PieceTrie, Vocabulary
from tengen.llm.tables import save_with_row_count
from tengen.llm.tasks import PerWorker, slice_batches
from tengen.llm.weight_sums import sum_weights
from tengen.llm.word_counts import count_words
from tengen.llm.words import WHITESPACE_TABLE, split_words
from tengen.sources.scratch import release, save

# A lattice uses about 200 bytes of memory per input byte.
_LATTICE_BYTES = 1 << 17
# Total pseudo-count given to the vocabulary's prior probabilities.
_PRIOR_PIECES = 1000


def _run_em_step(
    words: DataFrame,
    trie: PerWorker,
    log_probabilities: np.ndarray,
    log_prior: np.ndarray,
) -> np.ndarray:
    """Run one expectation-maximisation step over all training words. Each task emits at most one row per piece."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            piece_counts += (
                trie.get()
                .lattice(batch["word"])
                .expected_counts(log_probabilities, batch["n_marked"].to_numpy())
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = words.filter("n_marked > 0").mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses")).toArrow()
    counts = np.exp(log_prior) * _PRIOR_PIECES
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log(counts / counts.sum())


def _score_words(
    words: DataFrame, trie: PerWorker, log_probabilities: np.ndarray
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            keys = binary_hashes(batch["word"]).view(np.int64)
            scores = trie.get().lattice(batch["word"]).log_marginals(
                log_probabilities
            ) / math.log(10)
            yield pa.record_batch(
                {
                    "key": keys,
                    "n": batch["n"],
                    "n_marked": batch["n_marked"],
                    "score": scores,
                }
            )

    return words.mapInArrow(
        score_batches, "key long, n long, n_marked long, score double"
    )


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(texts, WHITESPACE_TABLE)
    return words.hashes().view(np.int64), words.bounds, words.counts() + 1


def score_likelihood(
    documents: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    adaptation_rounds: int = 1,
    max_broadcast: int = 500_000,
) -> DataFrame:
    """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` rows with log10 scores.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus one end token. ``score`` is the marginal
    probability of the words under the subword model, times the probability of the document's length. The vocabulary's
    pieces are fixed; their probabilities are adapted to all rows matching ``is_training`` with ``adaptation_rounds``
    steps of expectation-maximisation (0 uses them as given). ``base_score`` is a baseline from a whole-token model
    with additive smoothing of 0.5 on the training counts. ``n_known`` counts the tokens seen in training.

    Every row is scored and counted, even if its id is null or duplicated. Null text is treated as empty, and rows
    where ``is_training`` is null are held out.
    """
    texts = documents.select(
        "doc_id", "text", coalesce(~is_training, lit(True)).alias("held_out")
    )
    n_end_tokens = texts.filter("NOT held_out").count()
    train_metrics = {
        "n_words": zeroifnull(F.sum("n_marked")),
        "n_distinct": count_if(col("n_marked") > 0),
    }
    word_counts = save(
        count_words(texts, WHITESPACE_TABLE, marked=~col("held_out")),
        "word-counts",
        **train_metrics,
    )
    train_tokens = word_counts.measured["n_words"] + n_end_tokens
    smoothed_total = train_tokens + 0.5 * (
        word_counts.measured["n_distinct"] + (n_end_tokens > 0) + 1
    )

    trie = PerWorker(documents.sparkSession, PieceTrie, vocabulary.pieces)
    log_probabilities = vocabulary.log_probabilities
    for _ in range(adaptation_rounds):
        log_probabilities = _run_em_step(
            word_counts.rows, trie, log_probabilities, vocabulary.log_probabilities
        )
    weights = _score_words(word_counts.rows, trie, log_probabilities).select(
        "key",
        col("n").alias("frequency"),
        (col("n_marked") > 0).cast("long").alias("n_known"),
        log10((col("n_marked") + 0.5) / smoothed_total).alias("base_score"),
        "score",
    )
    word_scores = save_with_row_count(weights, "word-scores")
    doc_totals = sum_weights(
        texts,
        _word_keys,
        word_scores,
        max_broadcast,
        ("doc_id", "held_out"),
        filter_unknown=False,
    )
    release(word_counts, word_scores)

    end_probability = (n_end_tokens + 0.5) / (train_tokens + 1)
    length_score = (col("n_tokens") - 1) * math.log10(1 - end_probability) + math.log10(
        end_probability
    )
    return doc_totals.rows.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + math.log10((n_end_tokens + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
        (col("score") + length_score).alias("score"),
    )
