"""Per-document sums of word or n-gram weights, looked up in a table of any size.

This is a shuffle join with two standard optimisations. To avoid skew, the most frequent keys go into a size-limited
broadcast and are summed map-side. To reduce shuffle volume, a size-limited Bloom filter drops keys that are not in
the table. Neither affects the results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    zeroifnull,
)

from tengen.llm.arrays import to_list_array, row_sums
from tengen.llm.tables import top_frequency_filter
from tengen.llm.tasks import PerWorker, map_texts
from tengen.sources.scratch import MaterializedTable, save

_KEYS_PER_FILTER_WORD = 6
_MAX_FILTER_WORDS = 1 << 23
# A key's low bits select a 64-bit word of the filter. The six bits at each of these shifts select a bit in that word.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)

# Maps texts to their concatenated, uniformly distributed signed 64-bit keys, per-text offsets and token counts.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _build_bloom_filter(table: MaterializedTable) -> np.ndarray:
    n_words = min(
        1 << (table.measured["n_rows"] // _KEYS_PER_FILTER_WORD).bit_length(),
        _MAX_FILTER_WORDS,
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    nonzero_words = (
        table.rows.groupBy(col("key").bitwiseAND(n_words - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter


class _FrequentWeights:
    def __init__(
        self,
        keys: np.ndarray,
        weights: list[np.ndarray],
        bloom_filter: np.ndarray | None,
    ) -> None:
        self._index = pd.Index(keys)
        self._weights = [np.append(w, 0) for w in weights]
        self._filter = bloom_filter

    def _may_be_known(self, keys: np.ndarray) -> np.ndarray:
        filter_words = self._filter[keys & (len(self._filter) - 1)]
        return (
            np.bitwise_and.reduce(
                [filter_words >> (keys >> shift & 63) for shift in _BLOOM_HASH_SHIFTS]
            )
            & 1
            == 1
        )

    def split(self, keys: np.ndarray, offsets: np.ndarray) -> list:
        """Return, per text, the keys that still need a join, followed by each weight's sum over the frequent keys."""
        if self._filter is not None:
            candidate_indices = np.flatnonzero(self._may_be_known(keys))
            keys, offsets = keys[candidate_indices], np.searchsorted(
                candidate_indices, offsets
            )
        weight_indices = self._index.get_indexer(keys)
        rare_indices = np.flatnonzero(weight_indices < 0)
        sums = (row_sums(weights[weight_indices], offsets) for weights in self._weights)
        return [
            to_list_array(keys[rare_indices], np.searchsorted(rare_indices, offsets)),
            *sums,
        ]


def sum_weights(
    documents_df: DataFrame,
    extract_keys: KeyExtractor,
    table: MaterializedTable,
    max_broadcast_keys: int,
    passthrough_cols: Sequence[str] = ("doc_id",),
    filter_unknown: bool = True,
) -> MaterializedTable:
    """Return one row per input row with ``passthrough_cols``, ``n_tokens`` and each weight summed over the row's keys.

    ``table`` must have a recorded row count and the columns ``key``, ``frequency`` and any number of weights.
    Unmatched keys contribute zero. If few keys are unmatched, disable ``filter_unknown`` to skip the Bloom filter.
    """
    weights = {
        name: dtype
        for name, dtype in table.rows.dtypes
        if name not in ("key", "frequency")
    }
    is_frequent = top_frequency_filter(table.rows, "frequency", max_broadcast_keys)
    frequent_rows = table.rows.where(is_frequent).select("key", *weights).toArrow()
    keys, first_indices = np.unique(frequent_rows["key"].to_numpy(), return_index=True)
    lookup_args = (
        keys,
        [frequent_rows[name].to_numpy()[first_indices] for name in weights],
        _build_bloom_filter(table) if filter_unknown else None,
    )
    frequent_weights = PerWorker(
        documents_df.sparkSession, _FrequentWeights, *lookup_args
    )

    def compute_partial_sums(texts: list[bytes]) -> list:
        keys, offsets, n_tokens = extract_keys(texts)
        return [n_tokens, *frequent_weights.get().split(keys, offsets)]

    schema = "n_tokens long, rare array<long>, " + ", ".join(
        f"{name} {dtype}" for name, dtype in weights.items()
    )
    # Once materialised, the generated row id is a stable, unique join key, even if document ids are null or duplicated.
    indexed_df = map_texts(
        documents_df, compute_partial_sums, schema, passthrough_cols
    ).withColumn("row", monotonically_increasing_id())
    partial_sums = save(indexed_df, "partial-sums")
    rare_sums_df = (
        partial_sums.rows.select("row", explode("rare").alias("key"))
        .join(table.rows.where(~is_frequent).select("key", *weights), "key")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in weights))
    )
    totals = ((col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in weights)
    sums = save(
        partial_sums.rows.join(rare_sums_df, "row", "left").select(
            *passthrough_cols, "n_tokens", *totals
        ),
        "weight-sums",
    )
    partial_sums.release()
    return sums
