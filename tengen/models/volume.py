"""Forecast the next hour's game count from each dataset's daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    when,
    zeroifnull,
)

from tengen.functions.clock import MICROS_PER_HOUR, epoch_hour

_HOURS_PER_WEEK = 7 * 24


def _adjust_expected_rate(
    observed: Column, window: WindowSpec, shrinkage: float
) -> Column:
    """Scale ``expected`` by the smoothed ratio of the window's ``games`` to the count expected for its ``hours``."""
    counts = observed["games"], observed["hours"] * col("expected")
    actual, expected = (zeroifnull(F.sum(count).over(window)) for count in counts)
    return col("expected") * (actual + shrinkage) / (expected + shrinkage)


def _build_hourly_grid(
    games: DataFrame, test_start: datetime, n_test_hours: int, decay: float
) -> DataFrame:
    """Return ``n_games`` per dataset and ``hour``, from a week before the test period starts (hour 0) to its end.

    All earlier weeks are aggregated into that first week: ``history`` holds the game and hour counts for the same
    hour of the week, weighted by a factor of ``decay`` per week of age. The row count per dataset is therefore
    independent of the length of its history.
    """
    hour = col("hour")
    age_weeks = floor((-1 - hour) / _HOURS_PER_WEEK)
    slots = (
        games.filter(col("dataset").isNotNull())
        .select(
            "dataset",
            (epoch_hour("event_time") - epoch_hour(lit(test_start))).alias("hour"),
        )
        .filter(hour < n_test_hours)
        .groupBy(
            "dataset",
            when(hour < 0, hour + age_weeks * _HOURS_PER_WEEK)
            .otherwise(hour)
            .alias("slot"),
        )
        .agg(
            count_if(hour >= -_HOURS_PER_WEEK).alias("n_games"),
            F.sum(when(hour < 0, F.pow(decay, age_weeks))).alias("weighted"),
            F.min(hour).alias("began"),
        )
    )
    counts_by_slot = map_from_entries(
        collect_list(struct("slot", struct("n_games", "weighted")))
    )
    counts = try_element_at("slots", hour)
    n_weeks = when(hour < 0, floor((hour - col("began")) / _HOURS_PER_WEEK) + 1)
    history = struct(
        counts["weighted"].alias("games"),
        ((1 - F.pow(decay, n_weeks)) / (1 - decay)).alias("hours"),
    )
    return (
        slots.groupBy("dataset")
        .agg(counts_by_slot.alias("slots"), F.min("began").alias("began"))
        .filter(col("began") < 0)
        .withColumn(
            "hour",
            explode(
                sequence(lit(-_HOURS_PER_WEEK).cast("long"), lit(n_test_hours - 1))
            ),
        )
        .select(
            "dataset",
            "hour",
            zeroifnull(counts["n_games"]).alias("n_games"),
            history.alias("history"),
        )
    )


def forecast_volume(
    games: DataFrame,
    test_start: datetime,
    n_test_hours: int = _HOURS_PER_WEEK,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Return actual and predicted hourly game counts from ``test_start``, for datasets with games before it.

    The base rate is the dataset's exponentially weighted mean over all its hours, with a half-life of
    ``half_life_weeks``. It is scaled by hour-of-day and day-of-week factors, then by a factor for the trailing 24
    hours that tracks growth and outages. The rate includes a pseudocount of one game, so it can recover from any gap.
    """
    hour = col("hour")
    history = col("history")
    dataset_window = Window.partitionBy("dataset")
    absolute_hour = hour + epoch_hour(lit(test_start))
    observed = struct(col("n_games").alias("games"), lit(1).alias("hours"))
    return (
        _build_hourly_grid(
            games, test_start, n_test_hours, decay=0.5 ** (1 / half_life_weeks)
        )
        .withColumn(
            "expected",
            (F.sum(history["games"]).over(dataset_window) + 1)
            / F.sum(history["hours"]).over(dataset_window),
        )
        .withColumn(
            "expected",
            _adjust_expected_rate(
                history, Window.partitionBy("dataset", absolute_hour % 24), 2
            ),
        )
        .withColumn(
            "expected",
            _adjust_expected_rate(
                history, Window.partitionBy("dataset", floor(absolute_hour / 24) % 7), 5
            ),
        )
        .withColumn(
            "predicted_games",
            _adjust_expected_rate(
                observed, dataset_window.orderBy(hour).rowsBetween(-24, -1), 5
            ),
        )
        .filter(hour >= 0)
        .select(
            "dataset",
            timestamp_micros(absolute_hour * MICROS_PER_HOUR).alias("window_start"),
            "n_games",
            "predicted_games",
        )
    )
