"""Token id storage as independently decodable blocks, compressed with a shared frequency table.

A token store is a directory of three Parquet tables, so Spark's built-in writers can commit it on any file system:

- ``frequencies``: the frequency table, with one row per token id in the vocabulary.
- ``blocks``: binary ``tengen.llm.rans`` blocks, each holding whole documents, with their ids and lengths.
- ``shards``: the global token offset of each write task. It is written last and marks the store as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    greatest,
    least,
    length,
    lit,
    spark_partition_id,
)

from tengen.llm.arrays import to_binary_array, from_binary_array, sizes_to_offsets
from tengen.llm.rans import BlockCoder, scaled_frequencies
from tengen.llm.tasks import SLICE_BYTES, PerWorker, slice_batches
from tengen.llm.tokenization import (
    DocumentEncoder,
    load_tokenizer,
    read_tokenizer_definition,
)
from tengen.sources.scratch import save

_BLOCKS_SCHEMA = "shard int, shard_offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, block binary"

# Blocks are large and already compressed. Small row groups let many tasks read one file in parallel.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _count_ids(encoded_df: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            local_counts += np.bincount(
                from_binary_array(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    totals = (
        encoded_df.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compress(
    encoded_df: DataFrame, coder: PerWorker, dtype: str, block_tokens: int
) -> DataFrame:
    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in slice_batches(
            batches, "ids", block_tokens * np.dtype(dtype).itemsize
        ):
            token_ids, offsets = from_binary_array(batch["ids"], dtype)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "shard_offset": [shard_offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "doc_lengths": [np.diff(offsets)],
                    "block": [coder.get().encode(token_ids)],
                }
            )
            shard_offset += len(token_ids)

    # The file row index breaks ties, so even a large run of duplicate rows is split across partitions.
    tie_breakers = {
        "size": length("ids"),
        "checksum": crc32("ids"),
        "place": col("_metadata.row_index"),
    }
    return (
        encoded_df.withColumns(tie_breakers)
        .repartitionByRange("doc_id", *tie_breakers)
        .sortWithinPartitions("doc_id", *tie_breakers)
        .select("doc_id", "ids", spark_partition_id().alias("shard"))
        .mapInArrow(compress_partition, _BLOCKS_SCHEMA)
    )


def write_tokens(
    documents_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 2_000_000,
) -> None:
    """Write each document's token ids followed by ``end_id`` to a new token store, in ascending ``doc_id`` order.

    Texts are tokenized once, and frequencies are computed over all tokens. Blocks hold about ``block_tokens`` tokens
    and end on document boundaries. A null or empty text is encoded as just ``end_id``. No rows are dropped: null
    ``doc_id`` values sort first, and duplicates are ordered by length, then checksum. Fails if the store exists.
    """
    spark = documents_df.sparkSession
    tokenizer_json = read_tokenizer_definition(tokenizer_file)
    vocab_size = max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values()) + 1
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    encoder = PerWorker(spark, DocumentEncoder, tokenizer_json, end_id, dtype)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            token_ids = to_binary_array(*encoder.get().encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})

    texts_df = documents_df.select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    encoded = save(
        texts_df.mapInArrow(tokenize_partition, "doc_id long, ids binary"), "token-ids"
    )
    frequencies = scaled_frequencies(_count_ids(encoded.rows, dtype, vocab_size))
    frequencies_df = spark.createDataFrame(
        pa.table({"id": np.arange(vocab_size), "frequency": frequencies})
    )
    frequencies_df.coalesce(1).write.parquet(f"{path}/frequencies")
    blocks_df = _compress(
        encoded.rows, PerWorker(spark, BlockCoder, frequencies), dtype, block_tokens
    )
    blocks_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    encoded.release()

    written_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    shard_sizes = (
        written_df.groupBy("shard").agg(F.sum("n_tokens")).toArrow().sort_by("shard")
    )
    shard_starts = pa.table(
        {
            "shard": shard_sizes[0],
            "shard_start": sizes_to_offsets(shard_sizes[1].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(shard_starts).coalesce(1).write.parquet(f"{path}/shards")


def _open_store(spark: SparkSession, path: str) -> tuple[DataFrame, PerWorker]:
    """Return the blocks with their global ``start`` offsets, and their decoder. There is one shard per write task."""
    frequencies = (
        spark.read.parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("id")["frequency"]
        .to_numpy()
    )
    shards_df = spark.read.schema("shard int, shard_start long").parquet(
        f"{path}/shards"
    )
    blocks_df = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(broadcast(shards_df), "shard")
    )
    block_start = col("shard_start") + col("shard_offset")
    return blocks_df.withColumn("start", block_start), PerWorker(
        spark, BlockCoder, frequencies
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store into ``(doc_id, start, n_tokens, ids)`` rows without a shuffle.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    A checksum mismatch in any block fails the job.
    """
    blocks_df, coder = _open_store(spark, path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start, doc_ids, doc_lengths, block in zip(
                *batch.columns, strict=True
            ):
                offsets = sizes_to_offsets(doc_lengths.values.to_numpy())
                token_ids = to_binary_array(coder.get().decode(block.as_py()), offsets)
                columns = [
                    doc_ids.values,
                    block_start.as_py() + offsets[:-1],
                    doc_lengths.values,
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    compressed_df = blocks_df.select("start", "doc_ids", "doc_lengths", "block")
    return compressed_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, returning one ``(start, ids)`` row per overlapping block."""
    blocks_df, coder = _open_store(spark, path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start, block in zip(
                batch["start"].to_pylist(), batch["block"], strict=True
            ):
                token_ids = coder.get().decode(
                    block.as_py(), max(start - block_start, 0), stop - block_start
                )
                yield pa.record_batch(
                    {"start": [max(start, block_start)], "ids": [token_ids.tobytes()]}
                )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return (
        blocks_df.filter(overlaps)
        .select("start", "block")
        .mapInArrow(decode_partition, "start long, ids binary")
    )
