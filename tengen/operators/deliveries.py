"""Validation, deduplication and lateness metrics for the raw delivery feed."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tengen.functions.arithmetic import integer_divide
from tengen.functions.clock import (
    DEFAULT_DELAY_SECONDS,
    MICROS_PER_SECOND,
    hour_end,
    epoch_hour,
    hour_start,
    is_late,
    micros_between,
    utc_date,
)
from tengen.functions.totals import OUTCOMES, OWN_TOTALS, merged_totals
from tengen.operators.statistics import filter_timed_games
from tengen.operators.timeline import Timeline

ARRIVAL_ORDER = ("arrival_time", "delivery_id")


def rule_violations() -> Column:
    """Return the comma-separated validation rules that a delivery fails, or an empty string if it is valid."""
    rules = {
        "null_dataset": col("dataset").isNull(),
        "null_length": col("game_length").isNull(),
        "negative_length": col("game_length") < 0,
        "null_time": col("event_time").isNull(),
        "bad_winner": col("winner").isNull() | ~col("winner").isin(*OUTCOMES),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def group_by_game(deliveries: DataFrame) -> GroupedData:
    """Group deliveries by ``file_name``.

    Selecting a whole record per group makes Spark sort by the grouping key. File names share long prefixes, so the
    key starts with a hash to speed up comparisons.
    """
    return deliveries.groupBy(xxhash64("file_name").alias("name_hash"), "file_name")


def get_latest_versions(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return ``file_name`` and the given columns from each game's latest delivery.

    The merged table from ``jobs.merge``, identified by its ``first_arrival`` column, is already deduplicated and
    only needs the projection.
    """
    if "first_arrival" in deliveries.columns:
        return deliveries.select("file_name", *columns)
    latest = group_by_game(deliveries).agg(
        F.max(struct(*ARRIVAL_ORDER, *columns)).alias("version")
    )
    return latest.select("file_name", *(f"version.{name}" for name in columns))


def split_by_arrival(deliveries: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog into batches of consecutive whole UTC arrival days, oldest first. Some may be empty."""
    first_day, last_day = deliveries.agg(
        utc_date(F.min("arrival_time")), utc_date(F.max("arrival_time"))
    ).first()
    if first_day is None:
        return [deliveries] * n_batches
    n_days = (last_day - first_day).days + 1
    start_days = [
        first_day + timedelta(days=n_days * i // n_batches) for i in range(n_batches)
    ]
    start_filters = [
        col("arrival_time") >= lit(f"{day}T00:00:00Z").cast("timestamp")
        for day in start_days
    ]
    return [
        deliveries.filter(start & ~next_start)
        for start, next_start in pairwise([*start_filters, lit(False)])
    ]


def find_hourly_gaps(hourly_totals: DataFrame) -> DataFrame:
    """Return one row for each run of empty hours between two hours with games."""
    time_window = Window.partitionBy("dataset").orderBy("window_start")
    previous_start = F.lag("window_start").over(time_window)
    return hourly_totals.select(
        "dataset",
        hour_end(previous_start).alias("gap_start"),
        col("window_start").alias("gap_end"),
        (epoch_hour("window_start") - epoch_hour(previous_start) - 1).alias("n_hours"),
        F.lag("n_games").over(time_window).alias("games_before"),
        col("n_games").alias("games_after"),
    ).filter(col("n_hours") > 0)


def compute_lateness_loss_curve(
    deliveries: DataFrame, delays: Sequence[int] = (0, 10, 60, 300, 3600, 86400)
) -> DataFrame:
    """Count the games dropped and hours affected per dataset for each allowed lateness in ``delays`` (seconds)."""
    late_counts = map_from_arrays(
        lit(list(delays)), array(*(count_if(is_late(delay)) for delay in delays))
    )
    return (
        filter_timed_games(deliveries)
        .groupBy("dataset", hour_start("event_time"))
        .agg(count("*").alias("n_games"), late_counts.alias("losses"))
        .select(
            "dataset", "n_games", explode("losses").alias("delay_seconds", "n_lost")
        )
        .groupBy("dataset", "delay_seconds")
        .agg(
            F.sum("n_games").alias("n_games"),
            F.sum("n_lost").alias("n_lost"),
            count_if(col("n_lost") > 0).alias("n_hours_hit"),
            count_if(col("n_lost") == col("n_games")).alias("n_hours_emptied"),
        )
    )


def _filter_with_dataset_and_time(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(col("dataset").isNotNull() & col("event_time").isNotNull())


def measure_out_of_order_lag(
    deliveries: DataFrame, limit_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Measure how far deliveries lag behind the maximum event time seen so far, per dataset and arrival day."""
    timeline = Timeline("dataset", ARRIVAL_ORDER)
    blocks = timeline.split(
        _filter_with_dataset_and_time(deliveries)
        .select("dataset", *ARRIVAL_ORDER, "event_time")
        .distinct()
    )
    lag = micros_between("event_time", greatest("newest", "event_time"))
    return (
        timeline.with_prior(blocks, maxima={"newest": col("event_time")})
        .groupBy("dataset", utc_date("arrival_time").alias("arrival_day"))
        .agg(
            count("*").alias("n_deliveries"),
            count_if(lag > 0).alias("n_out_of_order"),
            count_if(lag > limit_seconds * MICROS_PER_SECOND).alias("n_over_limit"),
            integer_divide(F.max(lag), MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )


def compute_delay_quantiles(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Approximate each dataset's delivery delay quantiles in milliseconds, to within a rank error of 0.02%."""
    delay_ms = integer_divide(micros_between("event_time", "arrival_time"), 1000)
    quantiles = percentile_approx(
        delay_ms, [percentile / 100 for percentile in percentiles], accuracy=5000
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
        "percent", "delay_ms"
    )
    return (
        _filter_with_dataset_and_time(deliveries)
        .groupBy("dataset")
        .agg(count("*").alias("n_games"), quantiles.alias("quantiles"))
        .select("dataset", "n_games", by_percentile)
        .select("dataset", "percent", "n_games", "delay_ms")
    )


def compute_corrected_hours(totals_by_lateness: DataFrame) -> DataFrame:
    """Compute the full totals of every hour with a late game, plus ``n_late`` and the mean of its on-time games.

    The input holds separate hourly totals for late and on-time games, distinguished by the boolean column ``late``.
    """
    return (
        totals_by_lateness.groupBy("dataset", "window_start")
        .agg(
            *merged_totals(),
            F.sum(when(col("late"), col("n_games"))).alias("n_late"),
            F.max(when(~col("late"), OWN_TOTALS.mean())).alias("published_mean"),
        )
        .filter(col("n_late").isNotNull())
    )


def describe_corrections(corrected_hours: DataFrame) -> DataFrame:
    """Describe the insert or update that each row of ``compute_corrected_hours`` applies to the published results."""
    n_on_time = col("n_games") - col("n_late")
    return corrected_hours.select(
        "dataset",
        "window_start",
        when(n_on_time == 0, "insert").otherwise("update").alias("action"),
        n_on_time.alias("n_on_time"),
        "n_late",
        "published_mean",
        OWN_TOTALS.mean().alias("corrected_mean"),
        *OWN_TOTALS.shares(),
    )
