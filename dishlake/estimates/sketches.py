"""Approximate quantiles and heavy hitters, computed in a single pass with bounded memory."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.orders import delivery_minutes, is_delivered, order_day
from dishlake.functions.times import week_start


def weekly_percentiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of delivery minutes per city and week, within a relative ``rank_error``."""
    quantiles = F.percentile_approx(
        delivery_minutes(),
        [percentile / 100 for percentile in percentiles],
        ceil(1 / rank_error),
    )
    return (
        orders.filter(is_delivered())
        .dropna(subset=["order_ts", "delivered_ts"])
        .groupBy("city", week_start(order_day()).alias("week_start"))
        .agg(
            F.count("*").alias("timed_orders"),
            *(
                quantiles[index].alias(f"p{percentile}_mins")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def busiest_restaurants(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all restaurants with at least ``min_share`` of a city's deliveries, and none below half that.

    A frequent-items sketch that tracks k ids has a count error below 3.5 / k of the rows. It is sized
    to keep the error within a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    max_items_tracked = ceil(16 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("restaurant_id"),
        F.lit(ceil(2 / min_share)),
        F.lit(max_items_tracked),
    )
    return (
        orders.filter(is_delivered())
        .dropna(subset=["city", "restaurant_id"])
        .groupBy("city")
        .agg(top_k.alias("leaders"), F.count("*").alias("city_orders"))
        .select(
            "city",
            F.inline("leaders").alias("restaurant_id", "estimated_orders"),
            "city_orders",
        )
        .filter(F.col("estimated_orders") >= 0.75 * min_share * F.col("city_orders"))
    )
