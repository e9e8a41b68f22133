"""Approximate distinct restaurant and customer counts over any date range, from daily sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.orders import is_delivered, order_day

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of about 1.2%.
REGISTER_BITS = 13


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Count deliveries and build HyperLogLog sketches of restaurants and customers per city and day."""
    return (
        orders.filter(is_delivered() & F.col("order_ts").isNotNull())
        .groupBy("city", order_day())
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("restaurant_id", REGISTER_BITS).alias("restaurants"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"),
        )
    )


def estimate_active_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count orders and estimate distinct restaurants and customers per city over an inclusive date range."""
    return (
        daily_sketches.filter(F.col("dt").between(start_date, end_date))
        .groupBy("city")
        .agg(*_united(""))
    )


def estimate_active_trailing(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Count orders and estimate distinct restaurants and customers over the trailing ``days`` calendar days.

    Returns one row per city and day with deliveries. The input also has only one row per city and day,
    so repartitioning it first is cheap and avoids shuffling the exploded rows.
    """
    return (
        daily_sketches.repartition("city")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("city", F.date_add("dt", "age").alias("dt"))
        .agg(*_united(f"_{days}d"), F.min("age").alias("age"))
        .filter(F.col("age") == 0)
        .drop("age")
    )


def _united(suffix: str) -> list[Column]:
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name + suffix)
        for name in ("restaurants", "customers")
    )
    return [F.sum("orders").alias(f"orders{suffix}"), *estimates]
