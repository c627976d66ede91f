"""N-gram tables, shuffled as compressed blocks into shards with a bounded number of training tokens.

Within a task, a table is a uint64 matrix of shape ``(n_columns, n_rows)``.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tengen.llm.arrays import GOLDEN_RATIO_64, mix64

# Values of up to three bytes are split into three byte planes. The header stores the table shape and plane sizes.
_N_PLANES = 3
_HEADER = f"<{2 + _N_PLANES}I"


def compress_table(table: np.ndarray) -> bytes:
    """Serialize a table as zstd-compressed byte planes of its small values, followed by the raw large values."""
    values = table.ravel()
    small_values = values.astype("<u4") + 1
    large_indices = np.flatnonzero(values >= 256**_N_PLANES - 1)
    small_values[large_indices] = 0
    planes = [
        pa.compress(small_values.view(np.uint8)[i::4].copy(), "zstd", asbytes=True)
        for i in range(_N_PLANES)
    ]
    return b"".join(
        [
            struct.pack(_HEADER, *table.shape, *map(len, planes)),
            *planes,
            values[large_indices].tobytes(),
        ]
    )


def decompress_table(block: bytes) -> np.ndarray:
    """Deserialize a block produced by ``compress_table``."""
    n_columns, n_rows, *plane_sizes = struct.unpack_from(_HEADER, block)
    small_values = np.zeros(n_columns * n_rows, "<u4")
    remaining = memoryview(block)[struct.calcsize(_HEADER) :]
    for i, size in enumerate(plane_sizes):
        plane = pa.decompress(remaining[:size], len(small_values), "zstd", asbytes=True)
        remaining = remaining[size:]
        small_values.view(np.uint8)[i::4] = np.frombuffer(plane, np.uint8)
    values = (small_values - 1).astype(np.uint64)
    values[small_values == 0] = np.frombuffer(remaining, np.uint64)
    return values.reshape(n_columns, n_rows)


def append_counts(table: np.ndarray, *counts: np.ndarray) -> np.ndarray:
    """Return the table with ``counts`` appended as integer columns."""
    return np.vstack([table, *(column.astype(np.uint64) for column in counts)])


def row_hashes(table: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row."""
    return reduce(lambda acc, column: mix64(acc) + column, table)


def count_by_row(table: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return the distinct rows with an extra column: each row's frequency, or the sum of its ``counts`` if given."""
    group_ids, unique_hashes = pd.factorize(row_hashes(table))
    representative_indices = np.empty(len(unique_hashes), np.int64)
    representative_indices[group_ids] = np.arange(len(group_ids))
    return append_counts(
        table.take(representative_indices, axis=1), np.bincount(group_ids, counts)
    )


def run_length_encode(values: np.ndarray) -> np.ndarray:
    """Return a table with the value and length of each run of equal values."""
    run_ends = np.append(np.flatnonzero(values[1:] != values[:-1]), len(values) - 1)
    return append_counts(values[run_ends], np.diff(run_ends, prepend=-1))


def _hash_to_bucket(tokens: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return (tokens * GOLDEN_RATIO_64 >> 32) * n_buckets >> 32


class Sharding:
    """Partitions n-grams by the last token of their context, co-locating them with their shorter suffixes.

    A token too frequent for one shard is salted with the preceding token and spread over consecutive shards. The
    ``frequent_tokens`` are encoded as their ranks, which compress well, and all other tokens as their hashes.
    """

    def __init__(
        self, frequent_tokens: np.ndarray, shards_per_token: np.ndarray, n_shards: int
    ) -> None:
        self._frequent = pd.Index(frequent_tokens)
        self._n_shards = n_shards
        self._spreads = np.append(shards_per_token, 1).astype(np.uint32)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each token as its rank if it is frequent, otherwise as its hash."""
        ranks = self._frequent.get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks.astype(np.uint64))

    def home(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's first shard."""
        return _hash_to_bucket(tokens, self._n_shards)

    def spread(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of shards each token is spread over."""
        return self._spreads[np.minimum(tokens, len(self._frequent)).view(np.int64)]

    def shard(self, previous_tokens: np.ndarray, last_tokens: np.ndarray) -> np.ndarray:
        """Compute each context's shard from its last two tokens."""
        return (
            self.home(last_tokens)
            + _hash_to_bucket(previous_tokens, self.spread(last_tokens))
        ) % self._n_shards


def split_by_shard(
    table: np.ndarray, shards: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shard, rows)`` for each non-empty shard, preserving row order."""
    sort_order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max())), kind="stable"
    )
    for row_indices in np.split(
        sort_order, np.flatnonzero(np.diff(shards[sort_order])) + 1
    ):
        yield int(shards[row_indices[0]]), table.take(row_indices, axis=1)


def map_shards(
    blocks: DataFrame,
    n_shards: int,
    func: Callable[[int, Iterator[dict]], Iterable[list]],
    schema: str,
    *sort_by: str,
) -> DataFrame:
    """Repartition by ``shard`` and pass each shard's rows in ``sort_by`` order to ``func``, which yields column lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            for columns in func(shard, rows):
                yield pa.record_batch(columns, schema=arrow_schema)

    partitioned = blocks.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", *sort_by
    )
    return partitioned.mapInArrow(process_shards, schema)
