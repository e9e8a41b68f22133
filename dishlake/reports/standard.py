"""The ten standard reports. Each takes the published gold DataFrame, so callers can filter by date first.

Nulls always sort last, and tie-breakers keep the output deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlake.functions.numbers import round_half_up


def latest_metrics(gold: DataFrame, rows: int = 10) -> DataFrame:
    """Return the first gold rows from the most recent days as a sanity check."""
    tie_breakers = map(F.asc_nulls_last, ("restaurant_id", "name", "cuisine", "city"))
    latest = gold.orderBy(F.desc_nulls_last("dt"), *tie_breakers).limit(rows)
    return latest.select("dt", "name", "city", "gmv", "late_rate")


def gmv_trend_by_city(gold: DataFrame) -> DataFrame:
    """Return GMV and delivered orders per day and city, sorted by day, then descending GMV."""
    return (
        gold.groupBy("dt", "city")
        .agg(_total_gmv(), _total_orders())
        .orderBy(F.asc_nulls_last("dt"), *_descending_order("total_gmv", "city"))
    )


def top_restaurants_per_day(gold: DataFrame, places: int = 5) -> DataFrame:
    """Return each day's top gold rows by GMV. Ties share a rank, so a day may exceed ``places`` rows.

    Filtering directly on the rank lets each task keep only its top-ranked rows before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy("dt").orderBy(F.desc_nulls_last("gmv")))
    return (
        gold.select("dt", "name", "city", "gmv", rank.alias("rank"))
        .filter(F.col("rank") <= places)
        .withColumn("rank", F.col("rank").cast("bigint"))
        .orderBy(*map(F.asc_nulls_last, ("dt", "rank", "name", "city")))
    )


def late_delivery_by_cuisine(gold: DataFrame) -> DataFrame:
    """Return the count and order-weighted percentage of late deliveries per cuisine."""
    late_count = F.sum("late_count")
    delivered_count = F.sum("orders_delivered")
    # Integer arithmetic keeps the half-up rounding exact.
    basis_points = F.call_function(
        "div", late_count * 20_000 + delivered_count, delivered_count * 2
    )
    return (
        gold.groupBy("cuisine")
        .agg(
            late_count.alias("total_late_orders"),
            delivered_count.alias("total_delivered"),
            (basis_points / 100).alias("late_rate_pct"),
        )
        .orderBy(*_descending_order("late_rate_pct", "cuisine"))
    )


def city_performance(gold: DataFrame) -> DataFrame:
    """Summarize performance per city, highest revenue first. Averages weight each gold row equally."""
    summary = _aggregate_performance(
        gold, "city", "active_restaurants", "avg_delivery_time"
    )
    return summary.orderBy(*_descending_order("total_revenue", "city"))


def daily_performance(gold: DataFrame) -> DataFrame:
    """Summarize performance per day, most recent first. Averages weight each gold row equally."""
    summary = _aggregate_performance(
        gold, "dt", "restaurants_active", "avg_delivery_minutes"
    )
    return summary.orderBy(F.desc_nulls_last("dt"))


def gmv_by_city(gold: DataFrame) -> DataFrame:
    """Return total GMV per city across all days, highest first."""
    return (
        gold.groupBy("city")
        .agg(_total_gmv())
        .orderBy(*_descending_order("total_gmv", "city"))
    )


def top_restaurants(gold: DataFrame, places: int = 10) -> DataFrame:
    """Return the top restaurant names by GMV.

    Restaurants with the same name are aggregated together, and unlisted ids are grouped under a null name.
    """
    totals = gold.groupBy("name").agg(_total_gmv())
    return totals.orderBy(*_descending_order("total_gmv", "name")).limit(places)


def avg_late_rate_by_cuisine(gold: DataFrame) -> DataFrame:
    """Return the mean late rate (0 to 1) per cuisine, weighting each gold row equally."""
    return gold.groupBy("cuisine").agg(F.avg("late_rate").alias("avg_late_rate"))


def daily_orders(gold: DataFrame) -> DataFrame:
    """Return the number of delivered orders per day."""
    return gold.groupBy("dt").agg(_total_orders())


def _aggregate_performance(
    gold: DataFrame, group_key: str, restaurants_alias: str, delivery_alias: str
) -> DataFrame:
    return gold.groupBy(group_key).agg(
        F.count_distinct("restaurant_id").alias(restaurants_alias),
        _total_orders(),
        F.round(F.sum("gmv"), 2).alias("total_revenue"),
        round_half_up(F.avg("avg_delivery_mins"), 1).alias(delivery_alias),
        round_half_up(100 * F.avg("late_rate"), 1).alias("avg_late_rate_pct"),
    )


def _total_gmv() -> Column:
    return F.sum("gmv").alias("total_gmv")


def _total_orders() -> Column:
    return F.sum("orders_delivered").alias("total_orders")


def _descending_order(measure: str, tie_breaker: str) -> list[Column]:
    return [F.desc_nulls_last(measure), F.asc_nulls_last(tie_breaker)]
