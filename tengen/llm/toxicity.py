"""Toxic passage detection using maximal scoring segments of word log-odds, with calibrated significance.

1. Score each word by its log-odds of occurring in a toxic document, under a Dirichlet prior (Monroe et al., 2008).
   Words that are not clearly toxic get a small negative score, so passages do not extend into clean text.
2. Find all maximal segments in one linear scan, regardless of how much clean text surrounds them.
3. Compute a length-adjusted p-value for each passage. In a clean text of ``n`` words, the best segment score follows
   the extreme value distribution ``P(best >= s) = 1 - exp(-K * n * exp(-decay * s))`` (Karlin and Altschul, 1990).
4. Sum ``-ln p`` over the passages and convert the sum to a probability with logistic calibration.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tengen.llm.arrays import binary_hashes, row_sums
from tengen.llm.minhash import SimilarityConfig
from tengen.llm.segments import maximal_segments
from tengen.llm.tables import broadcast_if_small, sample_labels, save_with_row_count
from tengen.llm.tasks import PerWorker, map_texts
from tengen.llm.word_counts import count_words
from tengen.llm.words import PUNCTUATION_TABLE, split_words
from tengen.sources.scratch import MaterializedTable, release, save

_PASSAGES_TYPE = "array<struct<first_byte:long,end_byte:long,score:double>>"
_EVIDENCE_BINS = 100
# Mean and precision of the Gaussian prior on the logistic intercept and slope.
_PRIOR_CURVE = np.array([-3.0, 3.0])
_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class ToxicityConfig:
    """Training parameters for the toxicity model.

    Training uses at most ``max_training_documents`` labelled documents, sampled by id hash; None disables the limit.
    The prior adds a pseudocount of ``prior_documents`` to each word, split in proportion to class size. A word is
    toxic if the log-likelihood ratio of its counts against those proportions exceeds ``min_evidence``. Its score is
    its log-odds in excess of ``margin``, shrunk toward zero as the ratio approaches that threshold. Only the top
    ``max_lexicon`` words are kept. All other words score ``-drift``.
    """

    max_training_documents: int | None = 50_000
    max_lexicon: int = 100_000
    prior_documents: float = 4.0
    min_evidence: float = 6.0
    margin: float = 1.0
    drift: float = 0.02


class _PassageScanner:
    def __init__(
        self, word_hashes: np.ndarray, scores: np.ndarray, drift: float
    ) -> None:
        self._lexicon = pd.Index(word_hashes)
        self._scores = np.append(scores, -drift)

    def scan(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Return the word count and scored passages of each text."""
        words = split_words(texts, PUNCTUATION_TABLE)
        scores = self._scores[self._lexicon.get_indexer(words.hashes())]
        passages = [[] for _ in texts]
        for text_index in np.flatnonzero(row_sums(scores > 0, words.bounds)).tolist():
            segments = maximal_segments(
                scores[words.bounds[text_index] : words.bounds[text_index + 1]]
            )
            passages[text_index] = [
                (*words.byte_range(text_index, start, end), score)
                for start, end, score in segments
            ]
        return words.counts(), passages


def _scan_passages(
    documents_df: DataFrame, scanner: PerWorker, passthrough_col: str
) -> DataFrame:
    schema = f"n_words long, passages {_PASSAGES_TYPE}"
    return map_texts(
        documents_df, lambda texts: scanner.get().scan(texts), schema, [passthrough_col]
    )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution for clean text: ``rate`` passages per word, with exponential scores of rate ``decay``."""

    rate: float
    decay: float

    def surprise(self, passage: Column) -> Column:
        """Return ``-ln p`` for the probability that ``n_words`` clean words contain a passage scoring at least as high."""
        log_expected = log(col("n_words") * self.rate) - passage["score"] * self.decay
        return when(log_expected < -30, -log_expected).otherwise(
            -log(-expm1(-exp(log_expected)))
        )

    def evidence(self) -> Column:
        """Return ``log1p`` of the sum of ``-ln p`` over a row's ``passages``."""
        return log1p(
            aggregate(
                "passages", lit(0.0), lambda acc, passage: acc + self.surprise(passage)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, the null distribution of its passage scores, and the logistic calibration coefficients."""

    scanner: PerWorker
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def score(self, documents_df: DataFrame, max_p_value: float = 0.05) -> DataFrame:
        """Return ``(doc_id, score, passages)`` rows, computed from the text alone and without a shuffle.

        ``passages`` lists the significant passages, each with its half-open UTF-8 byte range, score and p-value.
        Every row is scored, even if its id is null or duplicated. Null or empty texts get the lowest score.
        """
        probability = 1 / (1 + exp(-self.intercept - self.slope * self.law.evidence()))
        with_p_values = transform(
            "passages",
            lambda passage: passage.withField(
                "p_value", exp(-self.law.surprise(passage))
            ),
        )
        significant_passages = F.filter(
            with_p_values, lambda passage: passage["p_value"] <= max_p_value
        )
        scanned_df = _scan_passages(documents_df, self.scanner, "doc_id")
        return scanned_df.select(
            "doc_id", probability.alias("score"), significant_passages.alias("passages")
        )


def _select_training_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_documents: int | None
) -> MaterializedTable:
    """Sample ``(toxic, text)`` rows, deduplicated per class by minimum shingle hash, which near-duplicates usually share.

    Without deduplication, every rare word in a heavily duplicated toxic document would look toxic.
    """

    def compute_min_shingles(texts: list[bytes]) -> list[list[int]]:
        return [
            [
                int(shingles[0] >> 1) if len(shingles) else 0
                for shingles in SimilarityConfig().shingle_sets(texts)
            ]
        ]

    valid_labels_df = (
        labels_df.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    sampled_labels = sample_labels(valid_labels_df, documents_df, max_documents)
    labelled_df = documents_df.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    hashed_df = map_texts(
        labelled_df, compute_min_shingles, "family long", ("toxic", "text")
    )
    deduplicated_df = hashed_df.groupBy("family", "toxic").agg(
        F.min("text").alias("text")
    )
    return save_with_row_count(deduplicated_df.drop("family"), "toxicity-sample")


def _word_score(
    n_toxic: Column, n_clean: Column, toxic_prior: float, config: ToxicityConfig
) -> Column:
    """Score a word from its document frequencies in the toxic and clean classes."""
    classes = (n_toxic, toxic_prior), (n_clean, 1 - toxic_prior)
    toxic_rate, clean_rate = (
        n / prior + config.prior_documents for n, prior in classes
    )
    score = log(toxic_rate / clean_rate) - config.margin
    evidence = sum(
        zeroifnull(n * log(try_divide(n / prior, n_toxic + n_clean)))
        for n, prior in classes
    )
    is_toxic = (evidence > config.min_evidence) & (score > 0)
    confidence = 1 - try_divide(lit(config.min_evidence), evidence)
    return when(is_toxic, score * confidence).otherwise(-config.drift)


def _build_scanners(
    texts_df: DataFrame, config: ToxicityConfig
) -> dict[str, PerWorker]:
    """Build a scanner for unseen texts and a leave-one-out scanner for the training texts of each class."""
    word_counts_df = count_words(
        texts_df, PUNCTUATION_TABLE, col("toxic"), once_per_text=True
    )
    word_counts = save(
        word_counts_df,
        "toxicity-words",
        n=zeroifnull(F.sum("n")),
        n_toxic=zeroifnull(F.sum("n_marked")),
    )
    toxic_prior = (word_counts.measured["n_toxic"] + 1) / (
        word_counts.measured["n"] + 2
    )
    n_toxic = col("n_marked")
    n_clean = col("n") - col("n_marked")
    counts = {
        "new": (n_toxic, n_clean),
        "toxic": (n_toxic - 1, n_clean),
        "clean": (n_toxic, greatest(n_clean - 1, lit(0))),
    }
    scores = (
        _word_score(*class_counts, toxic_prior, config).alias(name)
        for name, class_counts in counts.items()
    )
    scored_df = (
        word_counts.rows.where(n_toxic > 0).select("word", *scores).where("clean > 0")
    )
    lexicon = scored_df.orderBy(desc("new"), "word").limit(config.max_lexicon).toArrow()
    word_counts.release()
    spark = texts_df.sparkSession
    word_hashes = binary_hashes(lexicon["word"].combine_chunks())
    return {
        name: PerWorker(
            spark, _PassageScanner, word_hashes, lexicon[name].to_numpy(), config.drift
        )
        for name in counts
    }


def _fit_logistic_curve(
    evidence: np.ndarray, n_docs: np.ndarray, n_toxic: np.ndarray
) -> np.ndarray:
    """Return the MAP intercept and slope for binned outcomes, using Newton's method with a capped step size."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    coefficients = _PRIOR_CURVE
    for _ in range(200):
        probability = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (n_toxic - n_docs * probability) - _PRIOR_PRECISION * (
            coefficients - _PRIOR_CURVE
        )
        hessian = (
            features.T * n_docs * probability * (1 - probability)
        ) @ features + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1, 2 * np.abs(step).max())
    return coefficients


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a ``(doc_id, toxic)`` row in ``labels_df``.

    Null ids and labels are ignored, and an id with multiple labels is toxic if any is 1. If there are no toxic
    examples, the lexicon is empty and all documents get the same low score.
    """
    train_texts = _select_training_texts(
        documents_df, labels_df, config.max_training_documents
    )
    scanners = _build_scanners(train_texts.rows, config)
    clean_df = _scan_passages(
        train_texts.rows.where("NOT toxic"), scanners["clean"], "toxic"
    )
    metrics = {
        "n_words": col("n_words"),
        "n_passages": size("passages"),
        "total_score": aggregate(
            "passages.score", lit(0.0), lambda acc, score: acc + score
        ),
    }
    clean_totals = {
        name: zeroifnull(F.sum(when(~col("toxic"), value)))
        for name, value in metrics.items()
    }
    scanned = save(
        clean_df.union(
            _scan_passages(train_texts.rows.where("toxic"), scanners["toxic"], "toxic")
        ),
        "passages",
        **clean_totals,
    )
    n_words, n_passages, total_score = (scanned.measured[name] + 1 for name in metrics)
    null_distribution = ExtremeValueLaw(
        rate=n_passages / n_words, decay=n_passages / total_score
    )

    bins = scanned.rows.groupBy(
        F.round(null_distribution.evidence() * _EVIDENCE_BINS) / _EVIDENCE_BINS
    )
    bin_counts = bins.agg(count("*"), count_if("toxic")).toArrow()
    release(train_texts, scanned)
    coefficients = _fit_logistic_curve(
        *(column.to_numpy() for column in bin_counts.columns)
    )
    return ToxicityModel(scanners["new"], null_distribution, *coefficients.tolist())
