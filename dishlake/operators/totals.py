"""Additive totals of delivered orders, from which every rate and mean is derived.

Additive totals can be pre-aggregated before a join, rolled up to a coarser grain or merged into
stored totals, with the same result as recomputing from the orders. The optimizer prunes unused
totals along with their source columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import (
    DELIVERED,
    delivery_seconds,
    is_delivered,
    is_late,
    order_day,
)

TOTALS = ("orders_delivered", "gmv", "timed_orders", "delivery_seconds", "late_count")


def aggregate_delivery_totals(
    orders: DataFrame,
    *keys: Column | str,
    status: str = DELIVERED,
    late_after_mins: float | None = None,
) -> DataFrame:
    """Aggregate delivered orders into ``TOTALS`` per group. ``gmv`` is null if all order values are null."""
    return (
        orders.filter(is_delivered(status))
        .withColumn("_seconds", delivery_seconds())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("orders_delivered"),
            F.sum("order_value").alias("gmv"),
            F.count("_seconds").alias("timed_orders"),
            F.sum("_seconds").alias("delivery_seconds"),
            F.count_if(is_late(late_after_mins)).alias("late_count"),
        )
    )


def aggregate_restaurant_daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate totals per non-null ``restaurant_id`` and ``dt``, across all cities."""
    valid_orders = orders.filter(
        F.col("restaurant_id").isNotNull() & F.col("order_ts").isNotNull()
    )
    return aggregate_delivery_totals(valid_orders, "restaurant_id", order_day())


def aggregate_daily_city_volumes(orders: DataFrame) -> DataFrame:
    """Count delivered ``orders`` per non-null ``city`` and ``dt``."""
    valid_orders = orders.filter(
        F.col("city").isNotNull() & F.col("order_ts").isNotNull()
    )
    totals = aggregate_delivery_totals(valid_orders, "city", order_day())
    return totals.select("city", "dt", F.col("orders_delivered").alias("orders"))


def roll_up(totals: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Roll up totals to the grain of ``keys``, preserving their data types, and compute ``extra_aggs``."""
    dtypes = dict(totals.dtypes)
    return totals.groupBy(*keys).agg(
        *(
            F.sum(name).cast(dtypes[name]).alias(name)
            for name in TOTALS
            if name in dtypes
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def with_restaurant_details(totals: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add ``restaurant_name`` and ``cuisine``, matching the result of aggregating enriched orders.

    A left join repeats an order once per matching restaurant row. Multiplying the totals by the number
    of duplicate rows is equivalent. Both sides are thus aggregated before the join, which avoids skew
    from busy restaurants. Spark broadcasts the restaurants only if they fit the session's threshold.
    """
    restaurant_counts = restaurants.groupBy(
        "restaurant_id", F.col("name").alias("restaurant_name"), "cuisine"
    ).agg(F.count("*").alias("_copies"))
    multiplier = F.coalesce("_copies", F.lit(1))
    dtypes = dict(totals.dtypes)
    scaled = {
        name: (F.col(name) * multiplier).cast(dtypes[name])
        for name in TOTALS
        if name in dtypes
    }
    return (
        totals.join(restaurant_counts, "restaurant_id", "left")
        .withColumns(scaled)
        .drop("_copies")
    )


def mean_delivery_minutes() -> Column:
    """Return the mean delivery minutes of orders with both timestamps, or null if there are none."""
    return safe_divide("delivery_seconds", F.col("timed_orders") * 60)


def late_order_rate() -> Column:
    """Return the fraction of delivered orders that were late, from 0 to 1."""
    return safe_divide("late_count", "orders_delivered")
