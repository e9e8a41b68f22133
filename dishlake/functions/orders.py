"""Order-level business rules for order date, delivery duration and late deliveries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dishlake.functions.times import epoch_seconds

# The status that counts as a sale, and the delivery time promised to customers.
DELIVERED = "DELIVERED"
LATE_AFTER_MINS = 30

PLACED = "PLACED"


def is_delivered(status: str = DELIVERED) -> Column:
    """Check for an exact match on ``status``. Other spellings and nulls do not match."""
    return F.col("status") == status


def order_day() -> Column:
    """Return the date the order was placed as ``dt``, even if it was delivered after midnight."""
    return F.col("order_ts").cast("date").alias("dt")


def delivery_seconds(
    start_col: str = "order_ts", end_col: str = "delivered_ts"
) -> Column:
    """Return the seconds between two timestamps, each truncated to whole seconds. May be negative."""
    return epoch_seconds(F.col(end_col)) - epoch_seconds(F.col(start_col))


def delivery_minutes(
    start_col: str = "order_ts", end_col: str = "delivered_ts"
) -> Column:
    """Return :func:`delivery_seconds` in fractional minutes."""
    return delivery_seconds(start_col, end_col) / 60


def has_plausible_delivery_time(max_mins: int = 180) -> Column:
    """Check that delivery took between one second and ``max_mins`` minutes, to exclude clock errors."""
    return delivery_seconds().between(1, 60 * max_mins)


def is_late(threshold_mins: float | None = None) -> Column:
    """Check whether delivery exceeded ``threshold_mins`` or, if omitted, ``late_delivery`` is 1. Never null."""
    if threshold_mins is None:
        return F.col("late_delivery").eqNullSafe(1)
    return F.coalesce(delivery_seconds() > 60 * threshold_mins, F.lit(False))
