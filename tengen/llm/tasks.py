"""Helpers for running NumPy and Arrow code over texts inside Spark tasks, in size-bounded batches."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1 << 20


class PerWorker:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks.

    The object may cache state, but results must not depend on it because each new worker starts from scratch.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *data: Any
    ) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(partial(factory, *data))}
        )

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            # Workers are reused, so free objects left by earlier jobs before they add to this job's memory usage.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache["built"] = cloudpickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["built"]


def _slice_bounds(values: pa.Array, size: int) -> Iterable[tuple[int, int]]:
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // size, prepend=0)) + 1
    return pairwise(sorted({0, *split_points.tolist(), len(values)}))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``size`` bytes of ``column`` plus one extra value."""
    for batch in batches:
        for start, stop in _slice_bounds(batch[column], size):
            yield batch[start:stop]


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[list[pa.RecordBatch]]:
    """Group rows already sorted by integer keys, yielding lists of batches with one complete group per batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        key_changed = np.logical_or.reduce(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys]
        )
        bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        *complete_groups, last_group = (
            batch[start:stop] for start, stop in pairwise(bounds)
        )
        pending = [last_group]
        yield complete_groups
    yield pending


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def map_texts(
    documents: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence[Any]],
    schema: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row: ``passthrough_cols``, then the ``schema`` columns computed by ``batch_fn``."""
    input_df = documents.select(
        *passthrough_cols, col("text").cast("string").alias("measured_text")
    )
    new_fields = StructType.fromDDL(schema).fields
    output_schema = StructType(input_df.schema.fields[:-1] + new_fields)
    names = output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "measured_text"):
            *passthrough, texts = batch.columns
            columns = zip(batch_fn(utf8_texts(texts)), arrow_types, strict=True)
            yield pa.record_batch(
                [*passthrough, *(pa.array(values, dtype) for values, dtype in columns)],
                names=names,
            )

    return input_df.mapInArrow(process_batches, output_schema)


def make_text_udf(
    batch_fn: Callable[[list[bytes]], Any], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a batch function that returns one value per text. Other columns stay in the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            batch_fn(utf8_texts(texts[start:stop]))
            for start, stop in _slice_bounds(texts, SLICE_BYTES)
        )
        return pa.chunked_array(
            [pa.array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return arrow_udf(apply_to_texts, result_type)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    n_chars = length("text").cast(documents.schema["n_chars"].dataType)
    return updated.withColumn("n_chars", coalesce(n_chars, "n_chars"))
