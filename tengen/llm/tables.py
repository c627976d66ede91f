"""Helpers for materialising intermediate tables with row counts and selecting subsets small enough to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from tengen.sources.scratch import MaterializedTable, save

MAX_BROADCAST_ROWS = 1_000_000

# Frequencies are bucketed on a log2 scale in steps of 1/64, giving at most a few thousand buckets.
_RANKS_PER_DOUBLING = 64


def save_with_row_count(
    df: DataFrame, purpose: str, **metrics: Column
) -> MaterializedTable:
    """Materialise the DataFrame and record its row count as the ``n_rows`` metric."""
    return save(df, purpose, n_rows=F.count("*"), **metrics)


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Return the table with a broadcast hint if ``n_rows`` is small enough, to avoid a shuffle. Assumes narrow rows."""
    return (
        broadcast(table.rows)
        if table.measured["n_rows"] <= MAX_BROADCAST_ROWS
        else table.rows
    )


def top_frequency_filter(df: DataFrame, frequency_col: str, max_rows: int) -> Column:
    """Return a predicate that selects at most ``max_rows`` rows with the highest frequencies.

    The cutoff comes from a histogram to avoid sorting the rows. Rows tied at the cutoff are all excluded.
    """
    bucket = floor(log2(frequency_col) * _RANKS_PER_DOUBLING)
    histogram = df.filter(col(frequency_col) > 0).groupBy(bucket).count().collect()
    for bucket_id, count in sorted(histogram, reverse=True):
        max_rows -= count
        if max_rows < 0:
            return coalesce(bucket > bucket_id, lit(False))
    return col(frequency_col) > 0


def sample_labels(
    labels: DataFrame, documents: DataFrame, max_rows: int | None
) -> MaterializedTable:
    """Return the documents' labels, hash-sampled down to ``max_rows`` if set. Expects one label row per id."""
    matched = save_with_row_count(
        labels.join(documents.select("doc_id").distinct(), "doc_id", "semi"), "labels"
    )
    if max_rows is None or matched.measured["n_rows"] <= max_rows:
        return matched
    # Pre-filter on the hash with a generous margin, so that few rows reach the single task that sorts them.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    candidates = matched.rows.filter(
        sample_key * matched.measured["n_rows"] < 2 * max_rows + 100
    )
    sample = save_with_row_count(
        candidates.orderBy(sample_key, "doc_id").limit(max_rows), "sampled-labels"
    )
    matched.release()
    return sample
