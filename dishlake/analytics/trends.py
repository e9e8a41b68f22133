"""Sales trends. Orders are pre-aggregated by day or week before window functions are applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import is_delivered, order_day
from dishlake.functions.times import week_start
from dishlake.operators.totals import (
    TOTALS,
    aggregate_delivery_totals,
    late_order_rate,
    mean_delivery_minutes,
    aggregate_restaurant_daily_totals,
    roll_up,
    with_restaurant_details,
)


def sales_cube(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of month, city and cuisine.

    Rolled-up dimensions are null. The ``rolled_up`` grouping id distinguishes them from nulls in the
    data: it is a bitmask with 4 for month, 2 for city and 1 for cuisine.
    """
    month = F.trunc(order_day(), "month").alias("month_start")
    totals = with_restaurant_details(
        aggregate_delivery_totals(orders, month, "city", "restaurant_id"), restaurants
    )
    return (
        totals.cube("month_start", "city", "cuisine")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("restaurant_id").alias("active_restaurants"),
            *(F.sum(name).alias(name) for name in TOTALS),
        )
        .select(
            "rolled_up",
            "month_start",
            "city",
            "cuisine",
            "active_restaurants",
            F.col("orders_delivered").alias("total_orders"),
            "gmv",
            late_order_rate().alias("late_rate"),
        )
    )


def rolling_totals(orders: DataFrame, days: int = 7) -> DataFrame:
    """Compute each restaurant's metrics over the trailing ``days`` calendar days, for every day with sales."""
    trailing_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(1 - days, 0)
    )
    return (
        aggregate_restaurant_daily_totals(orders)
        .withColumns({name: F.sum(name).over(trailing_window) for name in TOTALS})
        .select(
            "restaurant_id",
            "dt",
            F.col("orders_delivered").alias(f"orders_{days}d"),
            F.col("gmv").alias(f"gmv_{days}d"),
            mean_delivery_minutes().alias(f"avg_delivery_mins_{days}d"),
            late_order_rate().alias(f"late_rate_{days}d"),
        )
    )


def weekly_cuisine_trend(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute weekly GMV, share of city GMV and week-over-week growth per city and cuisine."""
    week = week_start(order_day()).alias("week_start")
    totals = aggregate_delivery_totals(
        orders.dropna(subset="order_ts"), week, "city", "restaurant_id"
    )
    weekly_totals = roll_up(
        with_restaurant_details(totals, restaurants), "week_start", "city", "cuisine"
    )

    city_week_window = Window.partitionBy("week_start", "city")
    previous_week_window = (
        Window.partitionBy("city", "cuisine")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_totals.select(
        "week_start",
        "city",
        "cuisine",
        F.col("orders_delivered").alias("total_orders"),
        "gmv",
        safe_divide("gmv", F.sum("gmv").over(city_week_window)).alias("city_share"),
        F.sum("gmv").over(previous_week_window).alias("previous_gmv"),
    ).withColumn(
        "growth", safe_divide(F.col("gmv") - F.col("previous_gmv"), "previous_gmv")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly restaurant retention, with cohorts defined by the week of first delivery."""
    first_week = F.min("week").over(Window.partitionBy("restaurant_id"))
    # Every member is active in the cohort's first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_restaurants").over(Window.partitionBy("cohort_week"))
    return (
        orders.filter(is_delivered())
        .select("restaurant_id", week_start(order_day()).alias("week"))
        .dropna()
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_restaurants"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_restaurants", "cohort_size"))
    )
