"""Packing tokenized documents into training sequences of a fixed capacity."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from tengen.llm.arrays import to_binary_array, positions_in_rows
from tengen.llm.packing_plan import Layout, plan_layouts
from tengen.llm.tasks import SLICE_BYTES, PerWorker, slice_batches
from tengen.llm.tokenization import DocumentEncoder, read_tokenizer_definition
from tengen.sources.scratch import save

_CELLS_PER_PARTITION = 8


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)`` rows, where ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text produces one piece containing only ``end_id``. Every row is treated as a document, even if
    its id is null or duplicated.
    """
    encoder = PerWorker(
        documents.sparkSession,
        DocumentEncoder,
        read_tokenizer_definition(tokenizer_file),
        end_id,
        "<u4",
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            token_ids, doc_offsets = encoder.get().encode(batch["text"])
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = positions_in_rows(n_pieces)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _create_long_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *column_names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, columns, strict=True)))
    )


def _slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table that maps each piece length and rank range to its target sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            end_rank = next_rank[length] + copies * layout.n_sequences
            slots.append(
                (length, next_rank[length], end_rank, copies, first_sequence, offset)
            )
            next_rank[length], offset = end_rank, offset + copies * length
        first_sequence += layout.n_sequences
    return _create_long_df(
        spark,
        slots,
        "length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )


def _rank_within_length(
    saved_pieces: DataFrame, counts: Mapping[int, int]
) -> DataFrame:
    """Assign each materialized piece a zero-based rank among pieces of the same length.

    To limit skew, a length with a large share of the pieces or tokens is salted into cells by hashing the stored row id.
    """
    spark = saved_pieces.sparkSession
    n_cells = _CELLS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_pieces = sum(counts.values())
    n_tokens = sum(length * n for length, n in counts.items())
    shares = {
        length: max(n / n_pieces, n * length / n_tokens) for length, n in counts.items()
    }
    cells_per_length = _create_long_df(
        spark,
        [(length, 1 + int(n_cells * shares[length])) for length in counts],
        "length",
        "cells",
    )
    salted = saved_pieces.join(broadcast(cells_per_length), "length").withColumn(
        "cell", pmod(xxhash64("place"), "cells")
    )
    preceding_cells = (
        Window.partitionBy("length")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cell_offsets = (
        salted.groupBy("length", "cell")
        .count()
        .withColumn("before", F.sum("count").over(preceding_cells))
    )
    rank_in_cell = (
        row_number().over(Window.partitionBy("length", "cell").orderBy("place")) - 1
    )
    # Safe to broadcast: there is at most one cell per length, plus a few per shuffle partition.
    return salted.join(broadcast(cell_offsets), ["length", "cell"]).withColumn(
        "rank", zeroifnull("before") + rank_in_cell
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    n_groups: int = 128,
    small_shares: Sequence[float] = (1 / 3, 1 / 5),
) -> DataFrame:
    """Bin-pack rows contiguously into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Large lengths are rounded up within ``n_groups`` equal-count groups, and the best mix of configurations is found
    for those few sizes. The actual pieces then replace the rounded ones, and small pieces are placed by best fit.
    Each fraction of the capacity in ``small_shares`` is tried as the small-piece threshold, and the plan with the
    fewest sequences is used. The plan covers the whole corpus and is computed from the length histogram alone; each
    piece is assigned a slot by its rank among pieces of the same length.

    Every row is packed, including duplicates. Existing ``sequence_id`` and ``offset`` columns are overwritten, and
    other columns pass through. Raises ``ValueError`` if any length is null, less than 1 or greater than ``capacity``.
    """
    is_valid_length = col("length").between(1, capacity)
    rows = pieces.select(col("length").cast("long"), struct("*").alias("content"))
    rows_with_id = rows.withColumn("place", monotonically_increasing_id())
    saved_pieces = save(
        rows_with_id, "pieces", n_unfit=count("*") - count_if(is_valid_length)
    )
    if saved_pieces.measured["n_unfit"]:
        raise ValueError(
            f"{saved_pieces.measured['n_unfit']} pieces do not have a length from 1 to {capacity}"
        )
    counts = dict(saved_pieces.rows.groupBy("length").count().collect())
    plans = (plan_layouts(counts, capacity, n_groups, share) for share in small_shares)
    slots = _slots(
        pieces.sparkSession,
        min(plans, key=lambda plan: sum(layout.n_sequences for layout in plan)),
    )

    sequence_id = col("first_sequence") + expr("(rank - first_rank) div copies")
    offset = col("first_offset") + (col("rank") - col("first_rank")) % col(
        "copies"
    ) * col("length")
    return (
        _rank_within_length(saved_pieces.rows, counts)
        .join(broadcast(slots), "length")
        .filter((col("first_rank") <= col("rank")) & (col("rank") < col("end_rank")))
        .select(
            col("content")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("placed")
        )
        .select("placed.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``(sequence_id, doc_ids, offsets, ids)`` rows. Each group holds only one sequence."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
