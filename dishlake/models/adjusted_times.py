"""Estimate restaurant delivery times adjusted for city and day effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import has_plausible_delivery_time, order_day
from dishlake.operators.ridge import TwoWayRidge
from dishlake.operators.totals import aggregate_delivery_totals
from dishlake.sources.scratch import materialize_with_metrics


def adjusted_times(orders: DataFrame, penalty: float = 20) -> DataFrame:
    """Return each restaurant's mean delivery minutes, both raw and adjusted for city-day effects.

    Delivery time is modelled as the global mean plus a restaurant effect plus a city-day effect, so
    traffic and weather delays are not attributed to the restaurant. The L2 ``penalty`` on the effects
    shrinks estimates for restaurants with few orders towards the mean.
    """
    timed_orders = orders.filter(has_plausible_delivery_time()).dropna(
        subset=["restaurant_id", "city"]
    )
    totals, metrics = materialize_with_metrics(
        aggregate_delivery_totals(
            timed_orders, "restaurant_id", "city", order_day()
        ).selectExpr(
            "restaurant_id",
            "city",
            "dt",
            "timed_orders AS count",
            "delivery_seconds / 60 AS minutes",
        ),
        mean=safe_divide(F.sum("minutes"), F.sum("count")),
    )
    global_mean = F.lit(metrics["mean"]).cast("double")
    centred = totals.withColumn(
        "total", F.col("minutes") - F.col("count") * global_mean
    )
    return (
        TwoWayRidge(["restaurant_id"], ["city", "dt"], penalty)
        .first_effects(centred)
        .select(
            "restaurant_id",
            F.col("count").alias("timed_orders"),
            (global_mean + F.col("total") / F.col("count")).alias("raw_mins"),
            (global_mean + F.col("effect")).alias("adjusted_mins"),
        )
    )
