"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tengen.operators import moves, parsing
from tengen.operators.joins import Lookup
from tengen.operators.sampling import sample_corpus_files
from tengen.operators.timeline import Timeline
from tengen.plans.catalog import QUERIES
from tengen.sources.scratch import save
from tengen.sources.tables import read_table
from tests.compare import assert_rows_equal, rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, half of which have key 0."""
    return spark.range(30_000).withColumn(
        "key", when(col("id") < 15_000, 0).otherwise(col("id") % 5000)
    )


@pytest.mark.parametrize(
    "name",
    [
        "length_stats",
        "winner_shares",
        "period_stats",
        "length_percentiles",
        "hourly_comparison_backfill",
        "hourly_forecast_backfill",
        "forecast_backtest",
        "unusual_hours",
        "delay_tolerance_curve",
    ],
)
def test_summaries_scan_once_and_aggregate_before_first_shuffle(
    spark, sample_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "file_name" not in scanned_columns and "player" not in scanned_columns
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize("operator", [parsing.parse, moves.move_table])
def test_parsing_avoids_shuffles_and_python_udfs(spark, sample_dir, operator):
    plan = get_executed_plan(
        operator(
            sample_corpus_files(read_table(spark, sample_dir, "sgf_files"), 0.5, 1)
        )
    )
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
    assert "md5" in plan.rpartition("Generate")[2]


@pytest.mark.parametrize("operator", [moves.opening_tree])
def test_filters_do_not_reparse_records(spark, sample_dir, operator):
    plan = get_executed_plan(operator(read_table(spark, sample_dir, "sgf_files")))
    filters = [node for node in plan.split("+- ") if node.startswith("Filter")]
    assert filters and not any("content" in node or r"\G" in node for node in filters)


def test_extreme_length_games_apply_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(QUERIES["extreme_games"](spark, sample_dir)),
    )


def test_timeline_splits_hot_key_and_preserves_running_aggregates(skewed, as_if_large):
    timeline = Timeline("key", ("id",))
    blocks_df = timeline.split(skewed)
    assert max(size for _, size in rows(blocks_df.groupBy("block").count())) < 7500
    hot_key_df = timeline.with_prior(
        blocks_df, sums={"n": lit(1)}, maxima={"last": col("id")}
    ).where("id < 15000")
    assert_rows_equal(
        hot_key_df.select("id", "n", "last"),
        [(n, n, n - 1 if n else None) for n in range(15_000)],
    )


def test_lookup_broadcasts_small_table(spark, skewed):
    table = save(spark.range(4000).withColumn("value", -col("id")), "test")
    assert "Exchange hash" not in get_executed_plan(
        Lookup(skewed, "key").fetch(skewed, "key", table, "id", value="value")
    )


def test_large_table_lookup_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large
):
    table = save(spark.range(4000).withColumn("value", -col("id")), "test")
    joined_df = Lookup(skewed, "key").fetch(skewed, "key", table, "id", value="value")
    assert_rows_equal(
        joined_df,
        [(key, row_id, -key if key < 4000 else None) for row_id, key in rows(skewed)],
    )
    assert (
        max(size for _, size in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 10_000
    )
