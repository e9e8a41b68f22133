"""Delivery time breakdown by stage: acceptance, preparation and transit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.orders import DELIVERED, PLACED, delivery_seconds

# Maps each stage to its (start, end) statuses, timed from the earliest event of each status.
STAGES = {
    "accept": (PLACED, "ACCEPTED"),
    "prepare": ("ACCEPTED", "PICKED_UP"),
    "ride": ("PICKED_UP", DELIVERED),
}


def stage_times(events: DataFrame) -> DataFrame:
    """Count the orders that completed each stage and average their duration in minutes, per city.

    Each order is assigned the minimum city across its status events. Duplicate events have no effect,
    and negative stage durations caused by producer clock skew are excluded.
    """
    statuses = dict.fromkeys(status for bounds in STAGES.values() for status in bounds)
    first_ts_cols = (
        F.min(F.when(F.col("status") == name, F.col("event_ts"))).alias(name)
        for name in statuses
    )
    return (
        events.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("city").alias("city"), *first_ts_cols)
        .withColumns(
            {stage: delivery_seconds(*bounds) for stage, bounds in STAGES.items()}
        )
        .unpivot("city", list(STAGES), "stage", "seconds")
        .filter(F.col("seconds") >= 0)
        .groupBy("city", "stage")
        .agg(F.count("*").alias("orders"), (F.avg("seconds") / 60).alias("avg_mins"))
    )
