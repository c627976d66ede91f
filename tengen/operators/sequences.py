"""Approximate counts of the most frequent three-move sequences.

Most of the 47 million possible sequences are rare, so an exact count by key would shuffle roughly one row per
move. Instead, each task builds a Spark frequent-items sketch, and the sketches are merged in two stages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    spark_partition_id,
    translate,
)

from tengen.functions.board import LINES
from tengen.functions.sgf import SEPARATOR, move_text
from tengen.operators.parsing import readable_records

# A sketch that tracks m items overestimates a count by less than 3.5 / m of the total.
_COUNTERS_PER_FREQUENT_ITEM = 8
_MERGE_BUCKETS = 512


def _extract_move_trigrams(main_line: Column) -> Column:
    """Extract every run of three consecutive stone placements as separator-delimited coordinates."""
    points = regexp_replace(move_text(main_line), f"{SEPARATOR}[BW]", SEPARATOR)
    trigram_pattern = SEPARATOR.join([f"[{LINES}]{{2}}"] * 3)
    return regexp_extract_all(
        points, lit(f"{SEPARATOR}(?=({trigram_pattern}){SEPARATOR})"), 1
    )


def find_frequent_sequences(
    files: DataFrame, inverse_support: int = 10_000
) -> DataFrame:
    """Return ``(sequence, n_uses)`` rows, including every sequence with a support of at least ``1 / inverse_support``.

    Sequences below half that threshold are never returned, and counts are overestimated by at most half the threshold.
    """
    max_items_tracked = _COUNTERS_PER_FREQUENT_ITEM * inverse_support
    return (
        readable_records(files)
        .select(explode(_extract_move_trigrams(col("main_line"))).alias("stones"))
        .withColumn("merger", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(stones, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # All rows form one group. Without a grouping key, an empty task would emit a sketch that Spark cannot serialize.
        .groupBy(col("total") > 0)
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(
            "total",
            inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
        )
        .filter(col("count") * inverse_support >= col("total"))
        .select(
            translate("item", SEPARATOR, "").alias("sequence"),
            col("count").alias("n_uses"),
        )
    )
