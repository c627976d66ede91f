"""Exact word counts, with map-side aggregation before the shuffle."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tengen.llm.tasks import slice_batches, utf8_texts
from tengen.llm.words import split_words

_MAX_PENDING_WORDS = 1_000_000


def _aggregate_word_counts(
    words: pa.DictionaryArray, n: np.ndarray | None, n_marked: np.ndarray
) -> pa.RecordBatch:
    sums = (
        np.bincount(words.indices, weights, len(words.dictionary)).astype(np.int64)
        for weights in (n, n_marked)
    )
    return pa.record_batch([words.dictionary, *sums], names=["word", "n", "n_marked"])


def _merge_word_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    counts = pa.concat_batches(batches)
    return _aggregate_word_counts(
        counts["word"].dictionary_encode(),
        counts["n"].to_numpy(),
        counts["n_marked"].to_numpy(),
    )


def count_words(
    documents_df: DataFrame,
    translation_table: bytes,
    marked: Column,
    once_per_text: bool = False,
) -> DataFrame:
    """Return ``(word, n, n_marked)`` rows: each word's bytes, total count and count in rows matching ``marked``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_batch = split_words(utf8_texts(batch["text"]), translation_table)
        words = word_batch.strings().dictionary_encode()
        row_indices = np.repeat(np.arange(len(batch)), word_batch.counts())
        if once_per_text:
            is_first = ~pd.Index(
                row_indices * len(words.dictionary) + words.indices.to_numpy()
            ).duplicated()
            words = words.filter(is_first)
            row_indices = row_indices[is_first]
        return _aggregate_word_counts(
            words, None, batch["marked"].to_numpy(zero_copy_only=False)[row_indices]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_counts = []
        for batch in slice_batches(batches, "text"):
            pending_counts.append(count_batch(batch))
            if sum(map(len, pending_counts)) > _MAX_PENDING_WORDS:
                yield _merge_word_counts(pending_counts)
                pending_counts = []
        if pending_counts:
            yield _merge_word_counts(pending_counts)

    texts_df = documents_df.select(
        col("text").cast("string"), coalesce(marked, lit(False)).alias("marked")
    )
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "word binary, n long, n_marked long"
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_marked").alias("n_marked")
    )
