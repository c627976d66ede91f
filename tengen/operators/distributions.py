"""Game-length distribution statistics.

Games are first aggregated by length. Exact percentiles and distances are then computed from a few thousand rows
per dataset, without sorting individual games.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from tengen.functions.clock import utc_date
from tengen.functions.totals import OUTCOMES, merged_totals
from tengen.operators.deliveries import get_latest_versions
from tengen.operators.statistics import dataset_totals, filter_timed_games
from tengen.sources.scratch import MaterializedTable, save

_DATASETS_PER_BLOCK = 200


def _with_cumulative_counts(totals: DataFrame, order_col: str) -> DataFrame:
    window = Window.partitionBy("dataset")
    return totals.withColumns(
        {
            "n_up_to": F.sum("n_games").over(window.orderBy(order_col)),
            "n_total": F.sum("n_games").over(window),
        }
    )


def length_histogram(games: DataFrame, bucket_width: int = 10) -> DataFrame:
    """Count games and outcomes per dataset and length bucket, with the cumulative share of games."""
    length = col("game_length").cast("long")
    buckets = dataset_totals(
        games, (length - pmod(length, lit(bucket_width))).alias("bucket_start")
    )
    return _with_cumulative_counts(buckets, "bucket_start").select(
        "dataset",
        "bucket_start",
        "n_games",
        *(f"n_{outcome}" for outcome in OUTCOMES),
        (col("n_up_to") / col("n_total")).alias("cumulative_share"),
    )


def length_percentiles(
    games: DataFrame, percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute exact game-length percentiles per dataset using the nearest-rank method."""
    return (
        _with_cumulative_counts(dataset_totals(games, "game_length"), "game_length")
        .withColumn("percent", explode(lit(list(percents))))
        .filter(col("n_up_to") * 100 >= col("n_total") * col("percent"))
        .groupBy("dataset", "percent")
        .agg(
            F.max("n_total").alias("n_games"), F.min("game_length").alias("game_length")
        )
    )


def extreme_games(deliveries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the longest and shortest games per dataset and UTC day, using the latest version of each game.

    Spark applies the rank limit in each task before the shuffle, so a high-volume day is not shuffled in full.
    """
    games = filter_timed_games(
        get_latest_versions(deliveries, "dataset", "game_length", "event_time")
    )
    length = col("game_length").cast("long")
    unpivoted = games.withColumns(
        {"day": utc_date("event_time"), "longest": -length, "shortest": length}
    ).unpivot(
        ["dataset", "day", "file_name", "game_length"],
        ["longest", "shortest"],
        "side",
        "sort_key",
    )
    position = row_number().over(
        Window.partitionBy("day", "dataset", "side").orderBy("sort_key", "file_name")
    )
    ranked = unpivoted.select(
        "dataset", "day", "side", position.alias("position"), "file_name", "game_length"
    )
    return ranked.filter(col("position") <= top_n)


def _pair_datasets(datasets: MaterializedTable) -> DataFrame:
    """Self-join datasets into pairs of structs ``a`` and ``b``, in name order. Each task joins two dataset blocks."""
    n_blocks = 1 + datasets.measured["n_datasets"] // _DATASETS_PER_BLOCK
    block = pmod(F.hash("dataset"), lit(n_blocks))
    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    left = datasets.rows.select(
        struct("*").alias("a"), block.alias("block_a"), all_blocks.alias("block_b")
    )
    right = datasets.rows.select(
        struct("*").alias("b"), all_blocks.alias("block_a"), block.alias("block_b")
    )
    return left.join(right, ["block_a", "block_b"]).filter(
        col("a.dataset") < col("b.dataset")
    )


def _length_ks_distance() -> Column:
    """Compute the Kolmogorov-Smirnov distance between the length histograms of ``a`` and ``b``."""

    def pair_counts(_: Column, count_a: Column, count_b: Column) -> Column:
        return struct(zeroifnull(count_a).alias("a"), zeroifnull(count_b).alias("b"))

    def update_state(acc: Column, entry: Column) -> Column:
        a, b = (acc[side] + entry["value"][side] for side in "ab")
        cdf_diff = F.abs(a / col("a.n_games") - b / col("b.n_games"))
        return struct(
            a.alias("a"),
            b.alias("b"),
            greatest(acc["widest"], cdf_diff).alias("widest"),
        )

    counts_by_length = sort_array(
        map_entries(map_zip_with("a.histogram", "b.histogram", pair_counts))
    )
    return aggregate(
        counts_by_length, expr("struct(0L AS a, 0L AS b, 0D AS widest)"), update_state
    )["widest"]


def dataset_contrast(games: DataFrame) -> DataFrame:
    """Compare every pair of datasets by mean length, length distribution and outcomes.

    ``length_distance`` is the Kolmogorov-Smirnov distance and ``winner_distance`` the total variation distance.
    Each dataset is first aggregated to one row with its histogram, so the self-join produces only one row per pair.
    """
    histogram = map_from_entries(collect_list(struct("game_length", "n_games"))).alias(
        "histogram"
    )
    datasets = (
        dataset_totals(games, "game_length")
        .groupBy("dataset")
        .agg(histogram, *merged_totals())
    )

    def compute_mean_diff(total_col: str) -> Column:
        return col(f"a.{total_col}") / col("a.n_games") - col(f"b.{total_col}") / col(
            "b.n_games"
        )

    return _pair_datasets(save(datasets, "histograms", n_datasets=count("*"))).select(
        *(col(f"{side}.dataset").alias(f"dataset_{side}") for side in "ab"),
        *(col(f"{side}.n_games").alias(f"n_{side}") for side in "ab"),
        compute_mean_diff("length_sum").alias("mean_diff"),
        _length_ks_distance().alias("length_distance"),
        (
            sum(F.abs(compute_mean_diff(f"n_{outcome}")) for outcome in OUTCOMES) / 2
        ).alias("winner_distance"),
    )
