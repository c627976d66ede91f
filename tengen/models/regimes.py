"""Detect change points: persistent shifts in a dataset's game length or win shares that require a new baseline."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    nullifzero,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tengen.functions.clock import hour_end, epoch_hour, hour_start
from tengen.functions.reshape import unpivot_rows
from tengen.functions.totals import OUTCOMES, game_totals
from tengen.operators.statistics import filter_timed_games


def _compute_hourly_moments(games: DataFrame) -> DataFrame:
    """Compute the game count, sum and sum of squares per dataset, measure and hour."""
    moments = [("length", col("length_sum"), col("length_squares"))]
    moments += [
        (name, col(f"n_{name}"), col(f"n_{name}").cast("double")) for name in OUTCOMES
    ]
    return (
        filter_timed_games(games)
        .groupBy("dataset", hour_start("event_time").alias("window_start"))
        .agg(*game_totals(), F.sum(col("game_length") ** 2).alias("length_squares"))
        .select(
            "dataset",
            "window_start",
            epoch_hour("window_start").alias("hour"),
            "n_games",
            unpivot_rows(["measure", "total", "squares"], moments),
        )
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy("dataset", "measure")


def _with_before_after_stats(moments: DataFrame, n_days: int) -> DataFrame:
    """Add the measure's mean ``before`` and ``after`` the start of each hour, and the statistics to compare them."""
    time_window = _series_window().orderBy("hour")
    span_hours = 24 * n_days

    def sum_range(column: str, start: int, end: int) -> Column:
        # Subtract cumulative sums: Spark recomputes a sliding frame for every row, but extends a growing one.
        cumsums = [
            F.sum(column).over(
                time_window.rangeBetween(Window.unboundedPreceding, bound)
            )
            for bound in (start - 1, end)
        ]
        return cumsums[1] - zeroifnull(cumsums[0])

    def count_games(start: int, end: int) -> Column:
        return nullifzero(sum_range("n_games", start, end))

    def mean(start: int, end: int, column: str = "total") -> Column:
        return sum_range(column, start, end) / count_games(start, end)

    def daily_means(days: range) -> Column:
        return array_compact(array(*(mean(24 * day, 24 * day + 23) for day in days)))

    hour = col("hour")
    return moments.withColumns(
        {
            "before": mean(-span_hours, -1),
            "after": mean(0, span_hours - 1),
            "variance": mean(-span_hours, span_hours - 1, "squares")
            - mean(-span_hours, span_hours - 1) ** 2,
            "scarcity": 1 / count_games(-span_hours, -1)
            + 1 / count_games(0, span_hours - 1),
            "days_before": daily_means(range(-2 * n_days, 0)),
            "days_after": daily_means(range(2 * n_days)),
            "has_room": hour.between(
                F.min(hour).over(_series_window()) + span_hours,
                F.max(hour).over(_series_window()) + 1 - span_hours,
            ),
        }
    )


def _is_persistent_shift() -> Column:
    """Check that at least 80% of the daily means before, and after, fall on their respective side of the midpoint."""
    shift = col("after") - col("before")
    midpoint = (col("after") + col("before")) / 2

    def is_consistent(means_col: str, direction: Column) -> Column:
        return 5 * size(
            F.filter(means_col, lambda mean: (mean - midpoint) * direction > 0)
        ) >= 4 * size(means_col)

    return (
        col("has_room")
        & is_consistent("days_before", -shift)
        & is_consistent("days_after", shift)
    )


def detect_regimes(
    games: DataFrame,
    n_days: int = 3,
    z_threshold: float = 5.0,
    min_effect: float = 0.05,
) -> DataFrame:
    """Segment each dataset's mean ``length`` and ``black``, ``white`` and ``none`` shares into stable regimes.

    Returns one row per regime, with its mean as ``level``. Every regime except the first starts at a change point
    and includes that point's ``shift`` and ``z``.

    The start of every hour is tested by comparing the ``n_days`` before it with the ``n_days`` after. It is a
    change point if it is the candidate with the largest absolute z-score in that window, and the difference is

    - statistically significant: over ``z_threshold`` standard errors;
    - large enough to matter regardless of sample size: over ``min_effect`` standard deviations;
    - persistent: for ``2 * n_days`` in each direction, at least 80% of the days with games fall on their respective
      side of the midpoint. This excludes both a transient anomaly and the recovery from it.
    """
    time_window = _series_window().orderBy("hour")
    span_hours = 24 * n_days
    effect_size = try_divide(
        col("after") - col("before"), sqrt(greatest("variance", lit(0.0)))
    )
    z = effect_size / sqrt("scarcity")
    peak_hour = max_by("hour", F.abs("z")).over(
        time_window.rangeBetween(-span_hours, span_hours)
    )
    return (
        _with_before_after_stats(_compute_hourly_moments(games), n_days)
        .withColumn(
            "z",
            when(
                (F.abs(z) > z_threshold)
                & (F.abs(effect_size) > min_effect)
                & _is_persistent_shift(),
                z,
            ),
        )
        .withColumn("z", when(peak_hour == col("hour"), col("z")))
        .withColumn("regime_no", (count("z").over(time_window) + 1).cast("int"))
        .groupBy("dataset", "measure", "regime_no")
        .agg(
            F.min("window_start").alias("starts_at"),
            hour_end(F.max("window_start")).alias("ends_at"),
            F.sum("n_games").alias("n_games"),
            (F.sum("total") / F.sum("n_games")).alias("level"),
            F.max("z").alias("z"),
        )
        .withColumn(
            "shift",
            col("level") - lag("level").over(_series_window().orderBy("regime_no")),
        )
    )
