"""Compare hourly metrics with baselines, and baselines with current games."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, sqrt, try_divide, var_pop, when

from tengen.functions.arithmetic import integer_divide
from tengen.functions.clock import epoch_hour, hour_start
from tengen.functions.reshape import unpivot_rows
from tengen.functions.totals import (
    LABELS,
    OUTCOMES,
    OVERALL_TOTALS,
    OWN_TOTALS,
    game_totals,
)
from tengen.operators.statistics import (
    to_baseline_stats,
    dataset_totals,
    unpivot_stats,
    filter_timed_games,
)
from tengen.sources.baselines import stat_kind, stat_value

_BASELINE_KEY = ["kind", "dataset", "label"]


def _to_keyed_metrics(stats: DataFrame, value_col: str) -> DataFrame:
    return stats.withColumns(
        {"kind": stat_kind(col("label")), value_col: stat_value()}
    ).drop("value", "share")


def with_overall_totals(hourly_totals: DataFrame) -> DataFrame:
    """Add the dataset-level ``OVERALL_TOTALS`` columns to each row of hourly totals."""
    return hourly_totals.withColumns(
        OVERALL_TOTALS.pooled_over(Window.partitionBy("dataset"))
    )


def compare_with_baselines(
    hourly_totals: DataFrame, baseline_entries: DataFrame
) -> DataFrame:
    """Inner join hourly metrics to their baseline entries and compute the absolute difference.

    Counts are not rescaled: an hourly count is compared with the count of the whole baseline.
    """
    baselines = baseline_entries.select(
        *_BASELINE_KEY, stat_value().alias("batch_value")
    )
    diff = F.abs(col("stream_value") - col("batch_value"))
    return (
        _to_keyed_metrics(unpivot_stats(hourly_totals), "stream_value")
        .join(baselines, _BASELINE_KEY)
        .select(
            "dataset",
            "window_start",
            "label",
            "stream_value",
            "batch_value",
            diff.alias("diff"),
        )
    )


def compare_with_overall(hourly_totals: DataFrame) -> DataFrame:
    """Compare each hourly metric with its dataset-wide value, excluding outcomes that never occur."""
    metrics = unpivot_rows(
        ["label", "hour_value", "overall_value"],
        (
            (
                label,
                OWN_TOTALS.figure(label).cast("double"),
                OVERALL_TOTALS.figure(label).cast("double"),
            )
            for label in LABELS
        ),
    )
    return (
        with_overall_totals(hourly_totals)
        .select("dataset", "window_start", metrics)
        .filter(~col("label").isin(*OUTCOMES) | (col("overall_value") > 0))
        .withColumn("diff", F.abs(col("hour_value") - col("overall_value")))
    )


def measure_baseline_staleness(
    games: DataFrame, baseline_entries: DataFrame
) -> DataFrame:
    """Compare saved baselines with metrics from ``games``. Missing and obsolete entries are null on one side."""
    saved = baseline_entries.select(*_BASELINE_KEY, stat_value().alias("saved_value"))
    current = _to_keyed_metrics(
        to_baseline_stats(dataset_totals(games)), "current_value"
    )
    change = col("current_value") - col("saved_value")
    return saved.join(current, _BASELINE_KEY, "full").withColumn("change", change)


def unusual_hours(games: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Find hours whose mean length or outcome share is over ``z_threshold`` standard errors from the dataset's."""
    hourly_totals = (
        filter_timed_games(games)
        .groupBy("dataset", hour_start("event_time").alias("window_start"))
        .agg(*game_totals(), var_pop("game_length").alias("length_variance"))
    )
    # Total variance is within-hour plus between-hour variance, so a single scan of the games is enough.
    sum_squares = col("n_games") * (
        col("length_variance")
        + (OWN_TOTALS.exact_mean() - OVERALL_TOTALS.exact_mean()) ** 2
    )
    hourly_totals = with_overall_totals(hourly_totals).withColumn(
        "squares", F.sum(sum_squares).over(Window.partitionBy("dataset"))
    )

    length_variance = when(
        OVERALL_TOTALS["length_max"] > OVERALL_TOTALS["length_min"],
        col("squares") / OVERALL_TOTALS["n_games"],
    )
    moments = [
        (
            "length",
            OWN_TOTALS.exact_mean(),
            OVERALL_TOTALS.exact_mean(),
            length_variance,
        )
    ]
    for name in OUTCOMES:
        expected = OVERALL_TOTALS[f"n_{name}"] / OVERALL_TOTALS["n_games"]
        moments.append(
            (
                name,
                OWN_TOTALS[f"n_{name}"] / OWN_TOTALS["n_games"],
                expected,
                expected * (1 - expected),
            )
        )
    measures = unpivot_rows(["measure", "observed", "expected", "variance"], moments)

    z = try_divide(
        (col("observed") - col("expected")) * sqrt("n_games"), sqrt("variance")
    )
    return (
        hourly_totals.select("dataset", "window_start", "n_games", measures)
        .select(
            "dataset",
            "window_start",
            "measure",
            "n_games",
            "observed",
            "expected",
            z.alias("z"),
        )
        .filter(F.round(F.abs("z"), 6) > z_threshold)
    )


def detect_hourly_drift(
    hourly_totals: DataFrame,
    baseline_entries: DataFrame,
    previous_drift: DataFrame | None = None,
) -> DataFrame:
    """Find hours whose mean length deviates from the baseline by more than 10%, with the run length so far.

    A run is a sequence of consecutive clock hours drifting in the same direction. ``previous_drift`` holds each
    dataset's last row from a previous call, so that runs can continue across batches.
    """
    baseline_means = baseline_entries.filter(
        (col("kind") == "length") & (col("label") == "mean")
    )
    deviation = col("hour_mean") - col("baseline_mean")
    drift_hours = (
        hourly_totals.select(
            "dataset", "window_start", OWN_TOTALS.mean().alias("hour_mean")
        )
        .join(
            baseline_means.select("dataset", col("value").alias("baseline_mean")),
            "dataset",
        )
        .filter(F.abs(deviation) > integer_divide(F.abs("baseline_mean"), 10))
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .withColumns({"run_hours": lit(1), "is_new": lit(True)})
    )
    if previous_drift is not None:
        drift_hours = drift_hours.unionByName(
            previous_drift.withColumn("is_new", lit(False))
        )

    time_window = Window.partitionBy("dataset", "direction").orderBy("window_start")
    run_window = Window.partitionBy("dataset", "direction", "run").orderBy(
        "window_start"
    )
    return (
        drift_hours.withColumn(
            "run", epoch_hour("window_start") - row_number().over(time_window)
        )
        .withColumn("run_hours", F.sum("run_hours").over(run_window).cast("int"))
        .filter("is_new")
        .select(
            "dataset",
            "window_start",
            "direction",
            "run_hours",
            "hour_mean",
            "baseline_mean",
        )
    )
