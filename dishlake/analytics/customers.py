"""Impact of late deliveries on repeat orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import is_delivered, is_late
from dishlake.functions.times import minutes, week_start
from dishlake.operators.ordered import Ordering
from dishlake.sources.scratch import materialize


def return_rate_by_lateness(orders: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute the weekly customer return rate after late and on-time deliveries.

    A customer counts as returning if they placed another order, of any status, after the delivered one
    and within ``within_days``. Orders are deduplicated by id, keeping the earliest timestamp; orders
    with a null id are deduplicated by timestamp. Deliveries with an incomplete follow-up window are
    excluded, since they would look like churn.
    """
    order_ts = F.col("order_ts")
    return_window = minutes(within_days * 24 * 60)
    delivery_counts = materialize(
        orders.dropna(subset=["customer_id", "order_ts"])
        .groupBy(
            "customer_id", "order_id", F.when(F.col("order_id").isNull(), order_ts)
        )
        .agg(
            F.min(order_ts).alias("order_ts"),
            F.bool_or(F.when(is_delivered(), is_late())).alias("was_late"),
        )
        .groupBy("customer_id", "order_ts")
        .agg(
            F.count_if("was_late").alias("late"),
            F.count_if(~F.col("was_late")).alias("punctual"),
        )
    )
    ordering = Ordering(["customer_id"], ["order_ts"])
    has_returned = (F.col("next.order_ts") <= order_ts + return_window).eqNullSafe(True)
    unpivoted = F.stack(F.lit(2), F.lit(True), "late", F.lit(False), "punctual").alias(
        "was_late", "deliveries"
    )
    return (
        ordering.with_next(ordering.sliced(delivery_counts), "next")
        .filter(
            order_ts + return_window <= delivery_counts.agg(F.max(order_ts)).scalar()
        )
        .select(
            week_start(order_ts.cast("date")).alias("week_start"),
            has_returned.alias("returned"),
            unpivoted,
        )
        .filter(F.col("deliveries") > 0)
        .groupBy("week_start", "was_late")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(F.col("deliveries") * F.col("returned").cast("int")).alias("returns"),
        )
        .withColumn("return_rate", safe_divide("returns", "deliveries"))
    )
