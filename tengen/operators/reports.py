"""Historical hourly comparisons and forecasts, in the same line format that the live jobs print."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tengen.functions.lines import format_comparison_line, format_forecast_line
from tengen.functions.reshape import unpivot_rows
from tengen.functions.totals import (
    LENGTH_LABELS,
    OUTCOMES,
    OVERALL_TOTALS,
    OWN_TOTALS,
    RUNNING_TOTALS,
)
from tengen.operators.comparison import with_overall_totals
from tengen.operators.forecast import with_running_totals


def _build_report_metrics(
    hourly_totals: DataFrame, metrics_by_label: dict[str, str]
) -> DataFrame:
    """Return one row per dataset, hour and label, with the hourly, overall and running values of its metric."""
    metrics = unpivot_rows(
        ["label", "hourly", "overall", "running"],
        (
            (
                label,
                OWN_TOTALS.figure(metric),
                OVERALL_TOTALS.figure(metric),
                RUNNING_TOTALS.figure(metric),
            )
            for label, metric in metrics_by_label.items()
        ),
    )
    return with_overall_totals(with_running_totals(hourly_totals)).select(
        "dataset", "window_start", metrics
    )


def _format_comparison() -> Column:
    return format_comparison_line(
        col("dataset"), col("label"), col("hourly"), col("overall")
    )


def _format_forecast() -> Column:
    return format_forecast_line(col("dataset"), col("label"), col("running"))


def build_length_report(hourly_totals: DataFrame) -> DataFrame:
    """Build four length comparison lines and a mean-length forecast line for each row of hourly totals."""
    metrics = _build_report_metrics(
        hourly_totals, {label: label for label in LENGTH_LABELS} | {"forecast": "mean"}
    )
    line = when(col("label") == "forecast", _format_forecast()).otherwise(
        _format_comparison()
    )
    return metrics.select("dataset", "window_start", "label", line.alias("line"))


def build_winner_report(hourly_totals: DataFrame) -> DataFrame:
    """Build a forecast line per dataset, hour and outcome, plus a comparison if the outcome occurs in the dataset."""
    lines = _build_report_metrics(
        hourly_totals, {outcome: outcome for outcome in OUTCOMES}
    ).select(
        "dataset",
        "window_start",
        col("label").alias("winner"),
        when(col("overall") > 0, _format_comparison()).alias("comparison"),
        _format_forecast().alias("forecast"),
    )
    keys = ["dataset", "window_start", "winner"]
    return lines.unpivot(keys, ["comparison", "forecast"], "kind", "line").filter(
        col("line").isNotNull()
    )
