"""Perplexity-based quality filtering, using an n-gram model trained on trusted text and per-language thresholds."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, sqrt, struct, xxhash64

from tengen.llm.kneser_ney import train_ngram_model
from tengen.llm.tables import broadcast_if_small, sample_labels, save_with_row_count
from tengen.sources.scratch import MaterializedTable, working_tables

_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityConfig:
    """Settings for model training and perplexity thresholds.

    The model is trained on all documents labelled ``quality = 1``, or on ``max_trusted_documents`` of them, sampled
    by id hash. A document passes if its perplexity is at most ``tolerance`` times the ``quantile`` for its language.
    Perplexity is a mean and is noisier for short documents, so ``allowance / sqrt(n_tokens)`` is added to the log10
    threshold. With tolerance 1 and allowance 0, a fixed fraction of each language passes.

    The model memorises its training texts and their near-duplicates, and many of these would push the quantile below
    the perplexity of all unseen text. They are therefore excluded from the quantile unless a language has no other
    texts. The same applies to any text below ``by_heart_ratio`` times the mean training perplexity.
    """

    order: int = 3
    max_trusted_documents: int | None = None
    quantile: float = 0.6
    tolerance: float = 1.5
    allowance: float = 5.0
    by_heart_ratio: float = 5.0


def _row_digest(documents: DataFrame) -> Column:
    return xxhash64(documents["doc_id"], documents["lang"], documents["text"])


def _language_quantiles(scored: DataFrame, config: QualityConfig) -> MaterializedTable:
    """Return ``(language, level)``: each language's log10 perplexity quantile, from a histogram of distinct texts."""
    training_mean = (
        scored.filter("trained_on").agg(avg("log10_perplexity")).first()[0] or 0
    )
    memorised = col("trained_on") | (
        F.pow(10.0, col("log10_perplexity") - training_mean) < config.by_heart_ratio
    )
    texts = scored.filter("n_tokens > 1").select(
        "lang", memorised.alias("by_heart"), "n_tokens", "log10_perplexity"
    )
    bins = ceil(col("log10_perplexity") * _BINS_PER_DECADE).alias("bin")
    histogram = (
        texts.distinct()
        .groupBy(col("lang").alias("language"), "by_heart", bins)
        .count()
    )
    window = Window.partitionBy("language", "by_heart")
    reached = F.sum("count").over(window.orderBy("bin")) >= config.quantile * F.sum(
        "count"
    ).over(window)
    level = F.min(struct("by_heart", "bin"))["bin"] / _BINS_PER_DECADE
    quantiles = (
        histogram.withColumn("reached", reached)
        .filter("reached")
        .groupBy("language")
        .agg(level.alias("level"))
    )
    return save_with_row_count(quantiles, "language-quantiles")


def classify_quality(
    documents: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, perplexity, max_perplexity, kept, row_digest)`` for each document.

    Requires a ``lang`` column. Every row is scored, including those with null or duplicate ids; duplicate texts count
    once towards the quantiles. Null languages form their own group. The threshold is inclusive. Null and
    whitespace-only texts are rejected. An id is trusted if all its non-null labels are 1. If there is no trusted
    text, all non-blank texts pass.
    """
    approved = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )
    trusted = broadcast_if_small(
        sample_labels(approved, documents, config.max_trusted_documents)
    )
    texts = documents.select(
        "doc_id", "lang", "text", _row_digest(documents).alias("row_digest")
    )
    model = train_ngram_model(texts.join(trusted, "doc_id", "semi"), config.order)
    scores = model.score(texts, ("doc_id", "lang", "row_digest"))
    model.release()

    log10_perplexity = F.round(-col("log10_probability") / col("n_tokens"), 9)
    scored = scores.join(trusted, "doc_id", "left").withColumns(
        {"log10_perplexity": log10_perplexity, "trained_on": col("quality").isNotNull()}
    )
    quantiles = broadcast_if_small(_language_quantiles(scored, config))
    log10_threshold = (
        col("level")
        + math.log10(config.tolerance)
        + config.allowance / sqrt("n_tokens")
    )
    return scored.join(
        quantiles, col("lang").eqNullSafe(col("language")), "left"
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        F.pow(10.0, "log10_perplexity").alias("perplexity"),
        F.pow(10.0, log10_threshold).alias("max_perplexity"),
        ((col("n_tokens") > 1) & (col("log10_perplexity") <= log10_threshold)).alias(
            "kept"
        ),
        "row_digest",
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass ``classify_quality``.

    Texts are shuffled only if there are too many rejected rows to broadcast.
    """
    with working_tables() as track:
        failing = classify_quality(documents, labels, config).filter("NOT kept")
        rejected = broadcast_if_small(
            track(
                save_with_row_count(failing.select("doc_id", "row_digest"), "rejected")
            )
        )
    join_cond = (_row_digest(documents) == rejected["row_digest"]) & documents[
        "doc_id"
    ].eqNullSafe(rejected["doc_id"])
    return documents.join(rejected, join_cond, "anti")
