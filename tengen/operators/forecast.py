"""Next-hour forecasts and their error metrics.

All functions work from hourly totals, so a dataset's window holds 8,760 rows per year regardless of its game count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from tengen.functions.clock import hour_end, epoch_hour
from tengen.functions.reshape import unpivot_rows
from tengen.functions.totals import OUTCOMES, OWN_TOTALS, RUNNING_TOTALS, Totals


def with_running_totals(
    totals: DataFrame, order_col: str = "window_start"
) -> DataFrame:
    """Add the ``RUNNING_TOTALS`` columns: cumulative totals per dataset, including the current row."""
    return totals.withColumns(
        RUNNING_TOTALS.pooled_over(Window.partitionBy("dataset").orderBy(order_col))
    )


def _metric_columns(totals: Totals, prefix: str) -> list[Column]:
    return [totals.mean().alias(f"{prefix}_mean"), *totals.shares(f"{prefix}_{{}}")]


def compute_running_forecasts(
    hourly_totals: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Return each hour's observed mean and shares, with their cumulative values as the next-hour forecast.

    ``prior_totals`` holds each dataset's totals from before the given hours.
    """
    if prior_totals is not None:
        hourly_totals = hourly_totals.unionByName(
            prior_totals, allowMissingColumns=True
        )
    return (
        with_running_totals(hourly_totals)
        .filter(col("window_start").isNotNull())
        .select(
            "dataset",
            "window_start",
            hour_end("window_start").alias("forecast_for"),
            *_metric_columns(OWN_TOTALS, "observed"),
            *_metric_columns(RUNNING_TOTALS, "predicted"),
        )
    )


def unpivot_forecasts(forecasts: DataFrame) -> DataFrame:
    """Unpivot ``compute_running_forecasts`` output to ``(dataset, window_start, label, observed, predicted)``.

    Observed and predicted values are cast to double.
    """
    prefixes = ["observed", "predicted"]
    metrics = (
        (label, *(col(f"{prefix}_{label}").cast("double") for prefix in prefixes))
        for label in ("mean", *OUTCOMES)
    )
    return forecasts.select(
        "dataset", "window_start", unpivot_rows(["label", *prefixes], metrics)
    )


def join_forecasts_with_actuals(hourly_totals: DataFrame) -> DataFrame:
    """Pair each running forecast with the actuals for its target hour, which are null if that hour has no games."""
    next_hour_totals = Totals("following_")
    next_hour_window = Window.partitionBy("dataset").orderBy("hour").rangeBetween(1, 1)
    return (
        with_running_totals(
            hourly_totals.withColumn("hour", epoch_hour("window_start")), "hour"
        )
        .withColumns(next_hour_totals.pooled_over(next_hour_window))
        .select(
            "dataset",
            hour_end("window_start").alias("forecast_for"),
            *_metric_columns(RUNNING_TOTALS, "predicted"),
            *_metric_columns(next_hour_totals, "actual"),
        )
    )


def backtest(hourly_totals: DataFrame) -> DataFrame:
    """Compute errors for hourly forecasts based on all earlier games, the last 24 hours and the previous hour."""
    window = Window.partitionBy("dataset").orderBy("hour")
    frames_by_method = {
        "running": window.rowsBetween(Window.unboundedPreceding, -1),
        "last_24h": window.rangeBetween(-24, -1),
        "previous": window.rowsBetween(-1, -1),
    }
    errors = {}
    for method, frame in frames_by_method.items():
        length_error, black_error = (
            F.sum(total_col).over(frame) / F.sum("n_games").over(frame)
            - col(total_col) / col("n_games")
            for total_col in ("length_sum", "n_black")
        )
        errors[method] = struct(
            length_error.alias("length"), black_error.alias("black")
        )
    return (
        hourly_totals.withColumn("hour", epoch_hour("window_start"))
        .withColumns(errors)
        .unpivot("dataset", list(frames_by_method), "method", "error")
        .filter(col("error.length").isNotNull())
        .groupBy("dataset", "method")
        .agg(
            count("*").alias("n_hours"),
            avg(F.abs("error.length")).alias("length_mae"),
            sqrt(avg(col("error.length") ** 2)).alias("length_rmse"),
            avg(F.abs("error.black")).alias("black_mae"),
        )
    )


def compute_smoothed_forecasts(
    hourly_totals: DataFrame, weight_percents: Sequence[int] = (5, 10, 20, 40, 80)
) -> DataFrame:
    """Exponentially smooth each dataset's hourly mean length, returning the RMSE and next forecast per weight."""
    series = hourly_totals.groupBy("dataset").agg(
        count("*").alias("n_hours"),
        sort_array(
            collect_list(struct("window_start", OWN_TOTALS.exact_mean().alias("mean")))
        )["mean"].alias("means"),
    )

    def build_state(level: Column, squared_error_sum: Column) -> Column:
        return struct(level.alias("level"), squared_error_sum.alias("squares"))

    def update_state(acc: Column, mean: Column) -> Column:
        error = mean - acc["level"]
        return build_state(
            acc["level"] + col("weight_percent") / 100 * error,
            acc["squares"] + error * error,
        )

    return (
        series.withColumn("weight_percent", explode(lit(list(weight_percents))))
        .withColumn(
            "final",
            aggregate("means", build_state(get("means", 0), lit(0.0)), update_state),
        )
        .select(
            "dataset",
            "weight_percent",
            "n_hours",
            sqrt(try_divide("final.squares", col("n_hours") - 1)).alias("rmse"),
            col("final.level").alias("next_mean"),
        )
    )
