"""Line formatting for text file and console output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    length,
    lit,
    replace,
    rpad,
    when,
)

from tengen.functions.clock import format_utc
from tengen.functions.totals import OUTCOMES, outcome

# Line templates, and padding widths for the hourly and baseline fields of a comparison.
STAT_FORMAT = "(%s,%s,%s)"
COMPARISON_FORMAT = "stream-1h-stat: %s, batch-stat: %s, diff: %s"
LENGTH_FORECAST_FORMAT = "Predicted %s mean game length for the next hour: %s"
WINNER_FORECAST_FORMAT = "Predicted win percentages for the next hour: %s"
HOURLY_LENGTH_WIDTH = 20
HOURLY_WINNER_WIDTH = 25
BASELINE_WIDTH = 20

# Shortest representations of the only floats between 2^-44 and 1 that Java 17 prints with an extra digit.
_SHORTEST_FORMS = {
    "7.4505806E-9": "7.450581E-9",
    "7.2759576E-12": "7.275958E-12",
    "3.6379788E-12": "3.637979E-12",
}


def format_share(share: Column) -> Column:
    """Format a share as the shortest decimal that round-trips as a 32-bit float, e.g. ``0.0``, ``0.25``, ``7.5E-4``."""
    text = share.cast("float").cast("string")
    for java_repr, shortest_repr in _SHORTEST_FORMS.items():
        text = replace(text, lit(java_repr), lit(shortest_repr))
    return text


def _format_metric(label: Column, value: Column) -> Column:
    return when(label.isin(*OUTCOMES), format_share(value)).otherwise(
        value.cast("long").cast("string")
    )


def _pad_right(text: Column, width: Column | int) -> Column:
    return rpad(text, greatest(length(text), lit(width)), " ")


def format_stat_line(dataset: Column, label: Column, value: Column) -> Column:
    """Format a metric as ``(dataset,label,value)``. The value is a share for outcome labels, otherwise an integer."""
    return format_string(STAT_FORMAT, dataset, label, _format_metric(label, value))


def format_comparison_line(
    dataset: Column, label: Column, hourly: Column, baseline: Column
) -> Column:
    """Format an hourly metric, its baseline and their absolute difference. Long names are never truncated."""
    width = when(label.isin(*OUTCOMES), HOURLY_WINNER_WIDTH).otherwise(
        HOURLY_LENGTH_WIDTH
    )
    return format_string(
        COMPARISON_FORMAT,
        _pad_right(format_stat_line(dataset, label, hourly), width),
        _pad_right(format_stat_line(dataset, label, baseline), BASELINE_WIDTH),
        _format_metric(label, F.abs(hourly - baseline)),
    )


def format_forecast_line(dataset: Column, label: Column, value: Column) -> Column:
    """Format the next-hour forecast: a share for outcome labels, otherwise the mean game length."""
    winner_line = format_string(
        WINNER_FORECAST_FORMAT, format_stat_line(dataset, label, value)
    )
    length_line = format_string(
        LENGTH_FORECAST_FORMAT, dataset, _format_metric(label, value)
    )
    return when(label.isin(*OUTCOMES), winner_line).otherwise(length_line)


def format_game_line() -> Column:
    """Format a game row as ``(file_name,dataset,game_length,winner,time)``, without quoting or trimming."""
    fields = concat_ws(
        ",",
        "file_name",
        "dataset",
        "game_length",
        outcome(col("winner")),
        format_utc("event_time"),
    )
    return concat(lit("("), fields, lit(")"))
