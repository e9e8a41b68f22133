"""Audit mismatches between the restaurant list and the orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.orders import is_delivered, order_day


def audit_join_keys(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return restaurant ids in ``orders`` that do not match exactly one listing, with the affected GMV.

    ``issue`` is null_id, unlisted or repeated. ``excess_gmv`` is the GMV overcounted when the
    enrichment join fans out on a duplicate restaurant id.
    """
    order_totals = orders.groupBy("restaurant_id").agg(
        F.count("*").alias("order_rows"),
        F.zeroifnull(F.sum(F.when(is_delivered(), F.col("order_value")))).alias("gmv"),
    )
    listing_counts = (
        restaurants.groupBy("restaurant_id", "name", "cuisine")
        .count()
        .groupBy("restaurant_id")
        .agg(F.sum("count").alias("list_rows"), F.count("*").alias("list_variants"))
    )
    issue = (
        F.when(F.col("restaurant_id").isNull(), "null_id")
        .when(F.col("list_rows") == 0, "unlisted")
        .otherwise("repeated")
    )
    return (
        order_totals.join(listing_counts, "restaurant_id", "left")
        .fillna(0, ["list_rows", "list_variants"])
        .filter(F.col("list_rows") != 1)
        .select(
            "restaurant_id",
            issue.alias("issue"),
            "list_rows",
            "list_variants",
            "order_rows",
            "gmv",
            (F.col("gmv") * F.greatest(F.col("list_rows") - 1, F.lit(0))).alias(
                "excess_gmv"
            ),
        )
    )


def find_idle_restaurants(
    orders: DataFrame, restaurants: DataFrame, idle_days: int = 14
) -> DataFrame:
    """Return listed restaurants with no delivery in ``idle_days``, as of the latest delivered order overall."""
    activity = (
        orders.filter(is_delivered() & F.col("order_ts").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.max(order_day()).alias("last_dt"), F.count("*").alias("past_orders"))
    )
    as_of_date = orders.filter(is_delivered()).agg(F.max(order_day())).scalar()
    return (
        restaurants.filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.min("name").alias("name"))
        .join(activity, "restaurant_id", "left")
        .select(
            "restaurant_id",
            "name",
            "last_dt",
            F.datediff(as_of_date, "last_dt").alias("idle_days"),
            F.zeroifnull("past_orders").alias("past_orders"),
        )
        .filter(F.col("last_dt").isNull() | (F.col("idle_days") >= idle_days))
    )
