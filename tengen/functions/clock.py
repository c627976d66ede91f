"""UTC date and time helpers, and late-arrival detection.

All values are computed from epoch offsets because ``date_trunc`` and casts depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from tengen.functions.arithmetic import integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DEFAULT_DELAY_SECONDS = 60

# Sentinel bounds in epoch microseconds, aligned to midnight, well before year 1 and well after year 9999.
MIN_TIMESTAMP_MICROS = -1_000_000 * MICROS_PER_DAY
MAX_TIMESTAMP_MICROS = 10_000_000 * MICROS_PER_DAY


def _floor_micros(ts: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(ts)
    return micros - pmod(micros, lit(unit_micros))


def hour_start(ts: Column | str) -> Column:
    """Return the start of the hourly window containing the timestamp."""
    return timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def hour_end(ts: Column | str) -> Column:
    """Return the exclusive end of the hourly window containing the timestamp."""
    return timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR) + MICROS_PER_HOUR)


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since the epoch, for use as a sequential hour index."""
    return integer_divide(_floor_micros(ts, MICROS_PER_HOUR), MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(
        integer_divide(_floor_micros(ts, MICROS_PER_DAY), MICROS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_micros(unix_date(day).cast("long") * MICROS_PER_DAY)


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add(
        "SECOND",
        integer_divide(_floor_micros(ts, MICROS_PER_SECOND), MICROS_PER_SECOND),
        epoch,
    ).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def validate_delay(delay_seconds: int) -> None:
    """Raise ``ValueError`` if the allowed delay is negative."""
    if delay_seconds < 0:
        raise ValueError(
            f"The allowed delay must not be negative, but is {delay_seconds} seconds"
        )


def micros_past_close(delay_seconds: int) -> Column:
    """Return a delivery's lateness in microseconds, measured from its hourly window's end plus ``delay_seconds``."""
    validate_delay(delay_seconds)
    return (
        micros_between(hour_end("event_time"), "arrival_time")
        - delay_seconds * MICROS_PER_SECOND
    )


def is_late(delay_seconds: int) -> Column:
    """Return whether a delivery arrived at or after the close of its hourly window.

    The result depends only on the row, so it is independent of batch boundaries.
    """
    return micros_past_close(delay_seconds) >= 0
