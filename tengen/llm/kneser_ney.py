"""Sharded training and scoring for an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

The model is stored as counts, sharded by context, and the shard count scales with the training corpus. A shard holds
all orders of its n-grams, so scoring routes each token to exactly one shard and sums the partial scores.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tengen.llm.arrays import (
    sizes_to_offsets,
    mix64,
    positions_in_rows,
    random_bits,
    row_sums,
)
from tengen.llm.ngram_shards import (
    Sharding,
    split_by_shard,
    map_shards,
    compress_table,
    row_hashes,
    run_length_encode,
    count_by_row,
    decompress_table,
    append_counts,
)
from tengen.llm.tables import MAX_BROADCAST_ROWS, top_frequency_filter
from tengen.llm.tasks import PerWorker, slice_batches, utf8_texts
from tengen.llm.words import split_words
from tengen.sources.scratch import MaterializedTable, read_union, release, save

# Boundary token, encoded as 0. It acts as BOS in a context and as EOS when predicted.
_BOUNDARY = random_bits(1)[0]
_SPELLING = re.sub(rb"\d", b"0", re.sub(rb"\s", b" ", bytes(range(256))))
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Training tokens per shard: the target, and the minimum when splitting further to use idle cores.
_SHARD_TOKENS = 750_000
_MIN_SHARD_TOKENS = 50_000
# To limit skew, a token is spread across shards if it would fill more than this fraction of one.
_MAX_TOKEN_SHARE = 0.5
_BLOCK_TEXT_BYTES = 2 << 20
# Score the corpus in several passes over disjoint subsets, so only one subset's n-grams are on disk at a time.
_MIN_PASS_BYTES = 32 << 20
_MAX_PASSES = 6
# Bytes of input text per score aggregation task.
_SUMMED_TEXT_BYTES = 16 << 20

_BLOCKS = "shard int, data binary"
_COUNTED_BLOCKS = f"{_BLOCKS}, rare array<array<long>>"


def tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into words and ASCII punctuation, and return the token hashes and the token count per text.

    Case is preserved and digits are normalised to 0. In a run of identical tokens, the third and later each get a
    distinct hash. Otherwise the model would rate a frequent word repeated 100 times as more fluent than any sentence.
    """
    words = split_words(texts, _SPELLING, string.punctuation.encode())
    tokens = words.hashes()
    is_run_start = np.ones(len(tokens) + 1, bool)
    is_run_start[1:-1] = tokens[1:] != tokens[:-1]
    is_run_start[words.bounds] = True
    run_positions = positions_in_rows(np.diff(np.flatnonzero(is_run_start)))
    repeat_indices = np.flatnonzero(run_positions >= 2)
    tokens[repeat_indices] = mix64(
        tokens[repeat_indices] + run_positions[repeat_indices].astype(np.uint64)
    )
    return tokens, words.counts()


def _extract_ngrams(
    texts: list[bytes], order: int, sharding: Sharding
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-grams (at least bigrams) ending at each token and EOS, their shard ids, and the count per text."""
    hashes, counts = tokenize(texts)
    n_tokens, window_size = counts + 1, max(order, 3)
    starts = sizes_to_offsets(n_tokens + window_size) + window_size
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.repeat(starts[:-1], counts) + positions_in_rows(counts)] = sharding.codes(
        hashes
    )
    ends = np.repeat(starts[:-1], n_tokens) + positions_in_rows(n_tokens)
    ngrams = np.stack([padded[ends - lag] for lag in reversed(range(window_size))])
    return ngrams[-max(order, 2) :], sharding.shard(ngrams[-3], ngrams[-2]), n_tokens


def _plan_shards(texts: DataFrame) -> tuple[PerWorker, int]:
    """Return a ``Sharding`` that balances the n-grams across shards, and the number of shards."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BLOCK_TEXT_BYTES):
            tokens = tokenize(utf8_texts(batch["text"]))[0].view(np.int64)
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), names=["token", "n"]
            )

    token_counts = (
        texts.mapInArrow(count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    vocabulary = save(token_counts, "vocabulary", total=F.sum("n"))
    is_frequent = top_frequency_filter(vocabulary.rows, "n", MAX_BROADCAST_ROWS)
    top_tokens = (
        vocabulary.rows.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    vocabulary.release()

    total = vocabulary.measured["total"] or 1
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(
        max(total / _SHARD_TOKENS, min(n_cores, total / _MIN_SHARD_TOKENS))
    )
    fanouts = (
        np.ceil(top_tokens["n"].to_numpy() / total * n_shards / _MAX_TOKEN_SHARE)
        .clip(max=n_shards)
        .astype(np.int32)
    )
    frequent_tokens = np.append(
        _BOUNDARY, top_tokens["token"].to_numpy().view(np.uint64)
    )
    return (
        PerWorker(
            texts.sparkSession,
            Sharding,
            frequent_tokens,
            np.append(1, fanouts),
            n_shards,
        ),
        n_shards,
    )


def _count_higher_orders(longest: np.ndarray) -> list[np.ndarray]:
    """Return n-gram counts for orders 3 and up: raw counts for the highest order, continuation counts for the rest."""
    order = len(longest) - 1
    return (
        [*_count_higher_orders(count_by_row(longest[1:-1])), longest]
        if order > 3
        else [longest] * (order == 3)
    )


def _counts_of_counts(level: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(level[-1] == k)) for k in range(1, 5)]


def _counts_of_counts_metrics(n_levels: int) -> dict[str, Column]:
    """Build aggregates over count blocks for the number of n-grams with counts 1 to 4 at each level."""
    return {
        f"rare_{level}": array(*(F.sum(col("rare")[level][k]) for k in range(4)))
        for level in range(n_levels)
    }


def _count_highest_order(
    texts: DataFrame, order: int, sharding: PerWorker, n_shards: int
) -> MaterializedTable:
    """Count the highest-order n-grams, producing one block per shard."""

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BLOCK_TEXT_BYTES):
            ngrams, shard_ids, _ = _extract_ngrams(
                utf8_texts(batch["text"]), order, sharding.get()
            )
            shards, data = zip(
                *(
                    (shard, compress_table(count_by_row(rows)))
                    for shard, rows in split_by_shard(ngrams, shard_ids)
                )
            )
            yield pa.record_batch({"shard": pa.array(shards, pa.int32()), "data": data})

    def merge_counts(shard: int, blocks: Iterator[dict]) -> Iterator[list]:
        partial_counts = np.hstack(
            [decompress_table(block["data"]) for block in blocks]
        )
        counts = count_by_row(partial_counts[:-1], partial_counts[-1])
        # Sorting by context greatly improves compression.
        counts = counts.take(np.lexsort(counts[:-2]), axis=1)
        yield [
            [shard],
            [compress_table(counts)],
            [[_counts_of_counts(level) for level in _count_higher_orders(counts)]],
        ]

    merged = map_shards(
        texts.mapInArrow(partition_ngrams, _BLOCKS),
        n_shards,
        merge_counts,
        _COUNTED_BLOCKS,
    )
    return save(merged, "ngram-counts", **_counts_of_counts_metrics(order - 2))


def _count_bigrams(
    longest: MaterializedTable, order: int, sharding: PerWorker, n_shards: int
) -> MaterializedTable:
    """Count bigrams, producing one block per shard, partitioned by the first token's home shard."""

    def partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in (
            decompress_table(block.as_py())
            for batch in batches
            for block in batch["data"]
        ):
            bigrams = (
                count_by_row(_count_higher_orders(counts)[0][1:-1])
                if order > 2
                else counts
            )
            shards, data = zip(
                *(
                    (shard, compress_table(rows))
                    for shard, rows in split_by_shard(
                        bigrams, sharding.get().home(bigrams[0])
                    )
                )
            )
            yield pa.record_batch({"shard": pa.array(shards, pa.int32()), "data": data})

    def merge_counts(shard: int, blocks: Iterator[dict]) -> Iterator[list]:
        counts = np.empty((3, 0), np.uint64)
        for block in blocks:
            partial_counts = np.hstack([counts, decompress_table(block["data"])])
            counts = count_by_row(partial_counts[:-1], partial_counts[-1])
        yield [
            [shard],
            [compress_table(counts.take(np.lexsort(counts[:2]), axis=1))],
            [[_counts_of_counts(counts)]],
        ]

    merged = map_shards(
        longest.rows.mapInArrow(partition_bigrams, _BLOCKS),
        n_shards,
        merge_counts,
        _COUNTED_BLOCKS,
    )
    return save(merged, "bigram-counts", **_counts_of_counts_metrics(1))


def _count_unigrams(bigrams: MaterializedTable, order: int) -> MaterializedTable:
    """Return ``(shard, token, n)`` rows with the global count of every token in each shard's bigrams."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            first, second, n = decompress_table(block["data"])
            codes, tokens = pd.factorize(np.append(first, second))
            first_codes, second_codes = np.split(codes, 2)
            columns = {
                "shard": np.full(len(tokens), block["shard"], np.int32),
                "token": tokens.view(np.int64),
                "n": np.bincount(
                    second_codes, n if order == 1 else None, len(tokens)
                ).astype(np.int64),
                "at_home": np.bincount(first_codes, minlength=len(tokens)) > 0,
            }
            yield pa.record_batch(columns)

    partial_counts = bigrams.rows.mapInArrow(
        count_tokens, "shard int, token long, n long, at_home boolean"
    )
    global_counts = partial_counts.withColumn(
        "n", F.sum("n").over(Window.partitionBy("token"))
    )
    home_count = when(col("at_home"), col("n"))
    counts_of_counts = array(*(count_if(home_count == k) for k in range(1, 5)))
    return save(
        global_counts,
        "unigram-counts",
        n_tokens=count(home_count),
        total=F.sum(home_count),
        rare_0=counts_of_counts,
    )


def _build_lower_order_blocks(
    bigrams: MaterializedTable,
    unigrams: MaterializedTable,
    sharding: PerWorker,
    n_shards: int,
) -> MaterializedTable:
    """Join each bigram with both tokens' unigram counts and replicate it to every shard assigned to its first token."""

    def replicate_bigrams(block: pa.Table, tokens: pa.Table) -> pa.Table:
        counts = decompress_table(block["data"][0].as_py())
        token_index = pd.Index(tokens["token"].to_numpy().view(np.uint64))
        table = append_counts(
            counts,
            *(
                tokens["n"].to_numpy()[token_index.get_indexer(column)]
                for column in counts[:2]
            ),
        )
        fanouts = sharding.get().spread(table[0])
        data = []
        for fanout in np.unique(fanouts).tolist():
            data += [compress_table(table[:, fanouts >= fanout])] * (fanout - len(data))
        shards = (
            block["shard"][0].as_py() + np.arange(len(data), dtype=np.int32)
        ) % n_shards
        return pa.table({"shard": shards, "data": data})

    cogrouped = bigrams.rows.groupBy("shard").cogroup(unigrams.rows.groupBy("shard"))
    return save(
        cogrouped.applyInArrow(replicate_bigrams, _BLOCKS), "short-ngram-counts"
    )


def _estimate_discounts(counts_of_counts: list[int | None]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+."""
    n = dict(enumerate(counts_of_counts, 1))
    if not all(n.values()):
        return _FALLBACK_DISCOUNTS
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _lookup_discounts(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.array([0, *discounts]).take(counts.view(np.int64), mode="clip")


class _NgramLevel:
    """A shard's n-grams of one order. The last ``gains`` and ``backoffs`` entries are the defaults for unseen keys."""

    def __init__(self, counts: np.ndarray, discounts: tuple[float, ...]) -> None:
        n = counts[-1].astype(float)
        ngram_discounts = _lookup_discounts(counts[-1], discounts)
        self.context_of, contexts = pd.factorize(row_hashes(counts[:-2]))
        totals = np.bincount(self.context_of, n)
        self.gains = np.append((n - ngram_discounts) / totals[self.context_of], 0)
        self.backoffs = np.append(
            np.bincount(self.context_of, ngram_discounts) / totals, 1
        )
        self._size = len(counts) - 1
        self._contexts = pd.Index(contexts)
        self._grams = pd.Index(row_hashes(counts[:-1]))

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and n-gram indices for each input's suffix of this order, or -1 if unseen."""
        suffixes = ngrams[-self._size :]
        return self._contexts.get_indexer(
            row_hashes(suffixes[:-1])
        ), self._grams.get_indexer(row_hashes(suffixes))


class _ModelShard:
    """A task's in-memory representation of one model shard."""

    def __init__(
        self,
        lower_order: np.ndarray,
        longest: np.ndarray,
        discounts: list,
        total: int,
        oov_prob: float,
    ) -> None:
        self._bigrams = _NgramLevel(lower_order[:3], discounts[:2][-1])
        self._longer = [
            _NgramLevel(*level)
            for level in zip(_count_higher_orders(longest), discounts[2:], strict=True)
        ]
        self._uses_context = len(discounts) > 1
        first_probs, second_probs = (
            (n - _lookup_discounts(n, discounts[0])) / total + oov_prob
            for n in lower_order[3:]
        )
        self._log_first = np.full(len(self._bigrams.backoffs), math.log10(oov_prob))
        self._second = np.append(second_probs, 1)
        self._log_first[self._bigrams.context_of] = np.log10(first_probs)

    def weights(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one weight per n-gram. A text's weights sum to its log10 probability.

        Each weight is the log ratio of the last token's conditional to unigram probability, plus the unigram log
        probability of the previous token, which is always available on this shard. The BOS term therefore supplies
        the unigram probability for EOS.
        """
        context_idx, ngram_idx = self._bigrams.find(ngrams)
        prev_log_probs = self._log_first[context_idx]
        unigram_probs = self._second[ngram_idx]
        if not self._uses_context:
            return prev_log_probs
        ratio = (
            self._bigrams.gains[ngram_idx] / unigram_probs
            + self._bigrams.backoffs[context_idx]
        )
        for level in self._longer:
            context_idx, ngram_idx = level.find(ngrams)
            ratio = (
                level.gains[ngram_idx] / unigram_probs
                + level.backoffs[context_idx] * ratio
            )
        return prev_log_probs + np.log10(ratio)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. ``unknown`` is the unigram probability of an out-of-vocabulary (OOV) token."""

    order: int
    unknown: float
    unigram_total: int
    discounts: list[tuple[float, ...]]
    sharding: PerWorker
    n_shards: int
    short: MaterializedTable
    longest: MaterializedTable

    def _weigh(self, texts: DataFrame, n_bytes: float) -> DataFrame:
        """Return ``(text_digest, n_tokens, log10_probability)`` for each distinct ``(text_digest, text)`` row."""
        order = self.order
        sharding = self.sharding
        smoothing = (self.discounts, self.unigram_total, self.unknown)
        n_reducers = math.ceil(n_bytes / _SUMMED_TEXT_BYTES)

        def partition_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _BLOCK_TEXT_BYTES):
                ngrams, shard_ids, n_tokens = _extract_ngrams(
                    utf8_texts(batch["text"]), order, sharding.get()
                )
                digests = batch["text_digest"].to_numpy()
                table = np.vstack(
                    [np.repeat(digests.view(np.uint64), n_tokens), ngrams]
                )
                blocks = (
                    (
                        shard,
                        compress_table(rows[1:]),
                        compress_table(run_length_encode(rows[0])),
                    )
                    for shard, rows in split_by_shard(table, shard_ids)
                )
                shards, data, digest_runs = zip(*blocks)
                columns = {
                    "shard": pa.array(shards, pa.int32()),
                    "data": data,
                    "owners": digest_runs,
                }
                yield pa.record_batch(
                    columns | {"origin": np.full(len(shards), digests.sum())}
                )

        def score_shard(_: int, blocks: Iterator[dict]) -> Iterator[list]:
            tables = [
                np.empty((width, 0), np.uint64) for width in (5, max(order, 2) + 1)
            ]
            for part, group in groupby(blocks, itemgetter("part")):
                if part < len(tables):
                    tables[part] = np.hstack(
                        [decompress_table(block["data"]) for block in group]
                    )
                    continue
                shard = _ModelShard(*tables, *smoothing)
                tables.clear()
                for block in group:
                    ngrams, (digests, run_lengths) = decompress_table(
                        block["data"]
                    ), decompress_table(block["owners"])
                    bounds = sizes_to_offsets(run_lengths)
                    weights = row_sums(shard.weights(ngrams), bounds).view(np.uint64)
                    block_scores = append_counts(
                        digests, run_lengths, row_sums(ngrams[-1] == 0, bounds), weights
                    )
                    yield [
                        [block["origin"] % n_reducers],
                        [compress_table(block_scores)],
                        [block["origin"]],
                    ]

        def sum_scores(_: int, blocks: Iterator[dict]) -> Iterator[list]:
            for _, group in groupby(blocks, itemgetter("origin")):
                digests, *counts, weights = np.hstack(
                    [decompress_table(block["data"]) for block in group]
                ).view(np.int64)
                codes, unique_digests = pd.factorize(digests)
                yield [
                    unique_digests,
                    *(
                        np.bincount(codes, column)
                        for column in (*counts, weights.view(float))
                    ),
                ]

        query_blocks = texts.mapInArrow(
            partition_ngrams, f"{_BLOCKS}, owners binary, origin long"
        )
        blocks = query_blocks.withColumn("part", lit(2))
        for part, table in enumerate([self.short, self.longest]):
            model_blocks = table.rows.select("shard", "data", lit(part).alias("part"))
            blocks = blocks.unionByName(model_blocks, allowMissingColumns=True)
        partial_scores = map_shards(
            blocks, self.n_shards, score_shard, f"{_BLOCKS}, origin long", "part"
        )
        sums = map_shards(
            partial_scores,
            n_reducers,
            sum_scores,
            "text_digest long, n double, n_ends double, weight double",
            "origin",
        )
        n_copies = F.sum("n_ends")
        return sums.groupBy("text_digest").agg(
            (F.sum("n") / n_copies).cast("long").alias("n_tokens"),
            (F.sum("weight") / n_copies).alias("log10_probability"),
        )

    def score(
        self, documents: DataFrame, keep_cols: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, ``n_tokens`` and ``log10_probability`` for every row. EOS counts as a token.

        Null text is treated as empty.
        """
        text = col("text").cast("string")
        digest = xxhash64(text).alias("text_digest")
        texts = documents.select(digest, text.alias("text"))
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        n_passes = min(math.ceil(n_bytes / _MIN_PASS_BYTES), _MAX_PASSES)
        subsets = (
            texts.where(pmod("text_digest", lit(n_passes)) == pass_idx)
            for pass_idx in range(n_passes)
        )
        score_tables = [
            save(self._weigh(subset, n_bytes / n_passes), "text-scores")
            for subset in subsets
        ]
        scores = (
            documents.select(*keep_cols, digest)
            .join(read_union(score_tables), "text_digest")
            .drop("text_digest")
        )
        materialized = save(scores, "scores")
        release(*score_tables)
        return materialized.rows

    def release(self) -> None:
        """Delete the model's materialized tables. The model cannot be used for scoring afterwards."""
        release(self.short, self.longest)


def train_ngram_model(documents: DataFrame, order: int = 3) -> NgramModel:
    """Train a Kneser-Ney n-gram model on all documents.

    Unigrams are interpolated with a uniform distribution over the vocabulary plus one OOV token. With an empty
    corpus, every token is OOV and has probability 1.
    """
    texts = documents.select(col("text").cast("string"))
    sharding, n_shards = _plan_shards(texts)
    highest_order = _count_highest_order(texts, order, sharding, n_shards)
    bigrams = _count_bigrams(highest_order, order, sharding, n_shards)
    unigrams = _count_unigrams(bigrams, order)
    lower_order = _build_lower_order_blocks(bigrams, unigrams, sharding, n_shards)
    release(bigrams, unigrams)

    counts_of_counts = [unigrams.measured["rare_0"], bigrams.measured["rare_0"]]
    counts_of_counts += [
        highest_order.measured[f"rare_{level}"] for level in range(order - 2)
    ]
    discounts = [_estimate_discounts(counts) for counts in counts_of_counts[:order]]
    (n1, n2, *_), vocab_size, total = (
        counts_of_counts[0],
        unigrams.measured["n_tokens"],
        unigrams.measured["total"] or 1,
    )
    oov_prob = (
        float(np.dot(discounts[0], [n1, n2, vocab_size - n1 - n2]))
        / total
        / (vocab_size + 1)
        or 1.0
    )
    return NgramModel(
        order,
        oov_prob,
        total,
        discounts,
        sharding,
        n_shards,
        lower_order,
        highest_order,
    )
