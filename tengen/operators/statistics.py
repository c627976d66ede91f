"""Game-length statistics and win shares, per dataset and by additional dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, trunc

from tengen.functions.arithmetic import fraction
from tengen.functions.clock import hour_start, utc_date
from tengen.functions.ranks import rank_level
from tengen.functions.reshape import unpivot_rows
from tengen.functions.totals import (
    LENGTH_LABELS,
    OUTCOMES,
    OWN_TOTALS,
    TOTAL_COLUMNS,
    game_totals,
    merged_totals,
)


def measured(games: DataFrame) -> DataFrame:
    """Filter to games eligible for statistics: those with a non-null dataset and length."""
    return games.filter(col("dataset").isNotNull() & col("game_length").isNotNull())


def filter_timed_games(games: DataFrame) -> DataFrame:
    """Filter to games eligible for time-based statistics: those with a non-null dataset, length and event time."""
    return measured(games).filter(col("event_time").isNotNull())


def dataset_totals(games: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate totals by dataset and ``keys``. Partial aggregation keeps a large dataset from becoming a hot key."""
    return measured(games).groupBy("dataset", *keys).agg(*game_totals())


def hourly_totals(games: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate totals by dataset, UTC hour (``window_start``) and ``keys``. Hours without games are omitted."""
    return dataset_totals(
        filter_timed_games(games), hour_start("event_time").alias("window_start"), *keys
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up totals to one row per dataset and ``keys``."""
    return totals.groupBy("dataset", *keys).agg(*merged_totals())


def unpivot_stats(totals: DataFrame) -> DataFrame:
    """Unpivot each row of totals into seven ``(keys..., label, value, share)`` rows.

    ``count``, ``max``, ``mean`` and ``min`` populate ``value``; ``black``, ``white`` and ``none`` populate ``share``.
    """
    length_rows = [(label, OWN_TOTALS.figure(label), None) for label in LENGTH_LABELS]
    share_rows = [(label, None, OWN_TOTALS.share(label)) for label in OUTCOMES]
    keys = [name for name in totals.columns if name not in TOTAL_COLUMNS]
    return totals.select(
        *keys, unpivot_rows(["label", "value", "share"], length_rows + share_rows)
    )


def to_baseline_stats(totals: DataFrame) -> DataFrame:
    """Convert totals to the baseline format: the ``unpivot_stats`` rows, excluding outcomes that never occur."""
    return unpivot_stats(totals).filter(col("share").isNull() | (col("share") > 0))


def length_stats(games: DataFrame) -> DataFrame:
    """Return sorted ``(dataset, stat, value)`` rows with each dataset's game count and max, mean and min length."""
    metrics = dataset_totals(games).select(
        "dataset", *(OWN_TOTALS.figure(label).alias(label) for label in LENGTH_LABELS)
    )
    return metrics.unpivot("dataset", LENGTH_LABELS, "stat", "value").orderBy(
        "dataset", "stat"
    )


def winner_shares(games: DataFrame) -> DataFrame:
    """Return sorted ``(dataset, winner, n_games, total_games, share)`` rows for each outcome that occurs."""
    counts = dataset_totals(games).select(
        "dataset",
        col("n_games").alias("total_games"),
        *(col(f"n_{outcome}").alias(outcome) for outcome in OUTCOMES),
    )
    share = fraction(col("n_games"), col("total_games"))
    return (
        counts.unpivot(["dataset", "total_games"], OUTCOMES, "winner", "n_games")
        .filter(col("n_games") > 0)
        .select("dataset", "winner", "n_games", "total_games", share.alias("share"))
        .orderBy("dataset", "winner")
    )


def summary_columns() -> list[Column | str]:
    """Return the report columns for a row of totals: game count, max, min and mean length, and the outcome shares."""
    return [
        "n_games",
        "length_max",
        "length_min",
        OWN_TOTALS.mean().alias("length_mean"),
        *OWN_TOTALS.shares(),
    ]


def period_stats(
    games: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Compute statistics per dataset, grain and UTC period. Coarser grains are rolled up from the daily totals."""
    daily_totals = dataset_totals(
        filter_timed_games(games), utc_date("event_time").alias("day")
    )
    period_starts = {
        grain: col("day") if grain == "day" else trunc("day", grain) for grain in grains
    }
    periods = daily_totals.withColumns(period_starts).unpivot(
        ["dataset", *TOTAL_COLUMNS], list(grains), "grain", "period_start"
    )
    return roll_up_totals(periods, "grain", "period_start").select(
        "dataset", "grain", "period_start", *summary_columns()
    )


def shares_by_handicap_and_komi(games: DataFrame) -> DataFrame:
    """Compute mean length and win shares per dataset, handicap and finite komi."""
    valid_games = games.filter(
        col("handicap").isNotNull() & (F.abs("komi") < float("inf"))
    )
    return dataset_totals(valid_games, "handicap", "komi").select(
        "dataset",
        "handicap",
        "komi",
        "n_games",
        OWN_TOTALS.mean().alias("length_mean"),
        *OWN_TOTALS.shares(),
    )


def shares_by_rank_gap(games: DataFrame) -> DataFrame:
    """Compute mean length and win shares of even games per dataset and rank gap (black's level minus white's).

    Games are first aggregated by raw rank strings, so each pair of ranks is parsed once rather than once per game.
    """
    rank_totals = dataset_totals(
        games.filter(col("handicap") == 0), "black_rank", "white_rank"
    )
    rank_gap = rank_level(col("black_rank")) - rank_level(col("white_rank"))
    # Drop null gaps with explode: a filter would be pushed below the aggregation, along with the rank parsing.
    with_rank_gap = rank_totals.withColumn(
        "rank_gap", explode(array_compact(array(rank_gap)))
    )
    return roll_up_totals(with_rank_gap, "rank_gap").select(
        "dataset",
        "rank_gap",
        "n_games",
        OWN_TOTALS.mean().alias("length_mean"),
        *OWN_TOTALS.shares(),
    )
