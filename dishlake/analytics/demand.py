"""Order demand by city and time, for staff and courier capacity planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import is_delivered, is_late
from dishlake.functions.times import time_slot, weekday_and_hour
from dishlake.operators.ordered import (
    ROWS_PER_SLICE,
    SLICE,
    Ordering,
    get_max_group_size,
)
from dishlake.sources.scratch import materialize

# Must divide a day evenly so that no slot spans midnight.
_TIME_SLOT_MINS = 10


def hourly_profile(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, delivered share, GMV and late rate by city, weekday and hour."""
    placed_count = F.count("*")
    delivered_count = F.count_if(is_delivered())
    return (
        orders.filter(F.col("order_ts").isNotNull())
        .groupBy("city", *weekday_and_hour(F.col("order_ts")))
        .agg(
            placed_count.alias("orders_placed"),
            delivered_count.alias("orders_delivered"),
            safe_divide(delivered_count, placed_count).alias("delivered_share"),
            F.sum(F.when(is_delivered(), F.col("order_value"))).alias("gmv"),
            safe_divide(F.count_if(is_delivered() & is_late()), delivered_count).alias(
                "late_rate"
            ),
        )
    )


def peak_open_orders(orders: DataFrame) -> DataFrame:
    """Compute peak concurrent deliveries per city and day, and when the peak was first reached.

    Each order contributes +1 when placed and -1 when delivered, so the open count is a running sum
    per city that carries over midnight. The time of the peak within a slot does not depend on the
    slot's opening count, so the city-wide running sum needs only one row per slot.
    """
    ordering = Ordering(["city"], ["moment"])
    slots = ordering.sliced(
        materialize(_peak_concurrency_by_slot(_steps(orders))),
        by=F.col("moment").cast("date"),
    )
    slot_peak = F.col("open_after") - F.col("change") + F.col("rise")
    return (
        ordering.with_running_sums(slots, open_after=F.col("change"))
        .filter(F.col("started") > 0)
        .groupBy("city", F.col(SLICE).alias("dt"))
        .agg(
            F.sum("started").alias("orders_started"),
            F.max(slot_peak).alias("peak_open"),
            F.min_by("moment", F.struct(-slot_peak, "moment")).alias("peak_ts"),
        )
    )


def _time_slot_index() -> Column:
    return time_slot(F.col("moment"), _TIME_SLOT_MINS)


def _steps(orders: DataFrame) -> DataFrame:
    """Return signed deltas (``step``) to the open order count by ``city`` and timestamp (``moment``).

    Deltas with the same timestamp are pre-aggregated only if a slot is oversized, as that costs a shuffle.
    """

    def build_event(ts_col: str, delta: int) -> Column:
        return F.struct(F.col(ts_col).alias("moment"), F.lit(delta).alias("step"))

    deliveries = orders.filter(
        is_delivered() & (F.col("delivered_ts") > F.col("order_ts"))
    )
    deltas = deliveries.select(
        "city",
        F.inline(F.array(build_event("order_ts", 1), build_event("delivered_ts", -1))),
    )
    if (
        get_max_group_size(
            deltas.withColumn("slot", _time_slot_index()), ["city", "slot"]
        )
        <= ROWS_PER_SLICE
    ):
        return deltas
    return (
        deltas.groupBy("city", "moment")
        .agg(
            F.count_if(F.col("step") > 0).alias("started"),
            F.count_if(F.col("step") < 0).alias("ended"),
        )
        .select(
            "city",
            "moment",
            F.explode(F.array("started", -F.col("ended"))).alias("step"),
        )
        .filter(F.col("step") != 0)
    )


def _peak_concurrency_by_slot(deltas: DataFrame) -> DataFrame:
    """Aggregate orders ``started`` and the net ``change`` in open orders per city and time slot.

    If any order starts in the slot, ``moment`` is the earliest start with the highest open count and
    ``rise`` is the net change up to that point. Otherwise ``moment`` is an arbitrary time in the slot.
    """
    # Decrements sort first on timestamp ties, so the running sum at an order start never overcounts.
    ordering = Ordering(["city", "slot"], ["moment", "step"])
    # Derive the slot from the timestamp after repartitioning to keep it out of the shuffle.
    deltas = deltas.repartition("city", _time_slot_index()).withColumn(
        "slot", _time_slot_index()
    )
    is_end = F.col("step") < 0
    return (
        ordering.with_running_sums(deltas, rise=F.col("step"))
        .groupBy("city", "slot")
        .agg(
            F.sum(F.when(is_end, 0).otherwise(F.col("step"))).alias("started"),
            F.sum("step").alias("change"),
            F.min(F.struct(is_end, -F.col("rise"), "moment", "rise")).alias("peak"),
        )
        .select("city", "started", "change", "peak.moment", "peak.rise")
    )
