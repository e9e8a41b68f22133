"""Late delivery analytics: percentiles, streaks, kitchen load and hotspots."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import delivery_seconds, is_delivered, is_late
from dishlake.functions.times import minutes, time_slot, weekday_and_hour
from dishlake.operators.totals import (
    aggregate_delivery_totals,
    late_order_rate,
    mean_delivery_minutes,
    aggregate_restaurant_daily_totals,
    roll_up,
    with_restaurant_details,
)
from dishlake.sources.scratch import materialize_with_metrics

_SEGMENT_COLUMNS = ("city", "cuisine", "day_of_week", "hour_of_day")


def exact_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of delivery minutes per restaurant, without interpolation.

    Durations are whole seconds, so even the busiest restaurant reduces to a small histogram.
    """
    restaurant_window = Window.partitionBy("restaurant_id")
    histogram = (
        orders.filter(is_delivered())
        .dropna(subset=["order_ts", "delivered_ts"])
        .groupBy("restaurant_id", delivery_seconds().alias("seconds"))
        .count()
        .withColumn(
            "position", F.sum("count").over(restaurant_window.orderBy("seconds"))
        )
        .withColumn("timed_orders", F.sum("count").over(restaurant_window))
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_rank = 100 * F.col("position") >= percentile * F.col("timed_orders")
        return (F.min(F.when(reaches_rank, F.col("seconds"))) / 60).alias(
            f"p{percentile}_mins"
        )

    return histogram.groupBy("restaurant_id", "timed_orders").agg(
        *map(compute_percentile, percentiles), (F.max("seconds") / 60).alias("max_mins")
    )


def find_late_streaks(
    orders: DataFrame, min_late_rate: float = 0.25, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive days on which a restaurant's late rate was at least ``min_late_rate``."""
    late_days = aggregate_restaurant_daily_totals(orders).filter(
        late_order_rate() >= min_late_rate
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = F.unix_date("dt") - F.row_number().over(
        Window.partitionBy("restaurant_id").orderBy("dt")
    )
    return (
        late_days.withColumn("run", streak_id)
        .groupBy("restaurant_id", "run")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").cast("int").alias("streak_days"),
            F.sum("orders_delivered").alias("orders_delivered"),
            F.sum("late_count").alias("late_count"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("run")
    )


def lateness_by_load(orders: DataFrame, lookback_mins: int = 30) -> DataFrame:
    """Compute late rate and delivery time by the kitchen's order count in the lookback window.

    A kitchen is a (restaurant, city) pair. Timestamps are bucketed into slots of the lookback length, so
    the load is the earlier orders in the same slot plus those at or after the same offset in the previous
    slot. Each window partition holds at most two slots of one kitchen, and no self-join is needed.
    """
    kitchen_keys = ["restaurant_id", "city"]
    duration_secs = F.when(is_delivered(), delivery_seconds())
    measures = {
        "orders_delivered": F.count_if(is_delivered()),
        "late_count": F.count_if(is_delivered() & is_late()),
        "timed_orders": F.count(duration_secs),
        "delivery_seconds": F.sum(duration_secs),
    }
    events = (
        orders.dropna(subset=[*kitchen_keys, "order_ts"])
        .groupBy(*kitchen_keys, "order_ts")
        .agg(
            F.count("*").alias("placed"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .withColumn("slot", time_slot(F.col("order_ts"), lookback_mins))
    )
    start_and_expiry = F.array("order_ts", F.col("order_ts") + minutes(lookback_mins))
    events = events.select(
        "*", F.posexplode(start_and_expiry).alias("carried", "moment")
    )
    events = events.withColumn("slot", F.col("slot") + F.col("carried"))

    slot_window = Window.partitionBy(*kitchen_keys, "slot").orderBy("moment", "carried")
    initial_load = F.sum(F.col("placed") * F.col("carried")).over(
        slot_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # An order adds to the load when placed and is subtracted at its expiry event (carried = 1).
    load_delta = F.sum(F.col("placed") * (1 - 2 * F.col("carried"))).over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.withColumn("recent_orders", initial_load + F.zeroifnull(load_delta))
        .filter((F.col("carried") == 0) & (F.col("orders_delivered") > 0))
        .groupBy("recent_orders")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "recent_orders",
            "orders_delivered",
            late_order_rate().alias("late_rate"),
            mean_delivery_minutes().alias("avg_delivery_mins"),
        )
    )


def find_late_hotspots(
    orders: DataFrame,
    restaurants: DataFrame,
    min_orders: int = 20,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find the most general city, cuisine, weekday and hour segments with unusually high late rates.

    A hotspot meets ``min_orders`` and ``min_support`` and has at least ``min_lift`` times the overall
    late rate. It is omitted if a more general segment is also a hotspot. Unconstrained columns are null.
    """
    totals = aggregate_delivery_totals(
        orders, "restaurant_id", "city", *weekday_and_hour(F.col("order_ts"))
    )
    base_totals, metrics = materialize_with_metrics(
        roll_up(with_restaurant_details(totals, restaurants), *_SEGMENT_COLUMNS).select(
            *_SEGMENT_COLUMNS, "orders_delivered", "late_count"
        ),
        orders=F.sum("orders_delivered"),
        late=F.sum("late_count"),
    )
    # The product of two counts can overflow 64 bits, so compare the ratios using wide decimals.
    total_orders, total_late = (
        F.lit(metrics[name]).cast("decimal(38,0)") for name in ("orders", "late")
    )
    n_orders = F.col("orders_delivered")
    n_late = F.col("late_count")
    hotspots = (
        base_totals.withColumn("segment", F.explode(_segment_grouping_sets()))
        .groupBy("segment")
        .agg(
            F.sum(n_orders).alias("orders_delivered"), F.sum(n_late).alias("late_count")
        )
        .filter((n_orders >= min_orders) & (n_late > 0))
        .filter(
            n_orders * min_support.denominator >= total_orders * min_support.numerator
        )
        .filter(
            n_late * total_orders * min_lift.denominator
            >= n_orders * total_late * min_lift.numerator
        )
        .select("segment.*", "*")
    )
    redundant_segments = (
        hotspots.select("segment", F.explode(_segment_grouping_sets()).alias("simpler"))
        .filter(F.col("simpler") != F.col("segment"))
        .join(
            hotspots.select(F.col("segment").alias("simpler")), "simpler", "left_semi"
        )
    )
    return hotspots.join(redundant_segments, "segment", "left_anti").select(
        *_SEGMENT_COLUMNS,
        n_orders,
        n_late,
        safe_divide(late_order_rate(), safe_divide(total_late, total_orders)).alias(
            "lift"
        ),
    )


def _segment_grouping_sets() -> Column:
    """Build an array of distinct segments, one for each subset of a row's non-null dimensions."""
    field_options = [
        (F.col(name), F.lit(None).alias(name)) for name in _SEGMENT_COLUMNS
    ]
    return F.array_distinct(
        F.array(*(F.struct(*fields) for fields in product(*field_options)))
    )
