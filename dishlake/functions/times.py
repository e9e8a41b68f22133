"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def day_literal(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports year 1, which dirty data uses for "unknown"."""
    return F.lit(day and day.isoformat()).cast("date")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr(f"INTERVAL {int(count)} MINUTES")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    seconds = F.unix_timestamp(timestamp)
    # unix_timestamp truncates toward zero, which would round pre-epoch timestamps up.
    floored_seconds = F.floor(seconds_between(_epoch(), timestamp)).cast("bigint")
    return F.when(seconds <= 0, floored_seconds).otherwise(seconds)


def time_slot(timestamp: Column, window_mins: int) -> Column:
    """Return the index of the ``window_mins``-minute tumbling window containing ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / (60 * window_mins))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def weekday_and_hour(timestamp: Column) -> tuple[Column, Column]:
    """Return ``day_of_week`` (1 = Monday, 7 = Sunday) and ``hour_of_day`` (0 to 23)."""
    weekday = F.weekday(timestamp.cast("date")) + 1
    return weekday.alias("day_of_week"), F.hour(timestamp).alias("hour_of_day")
