"""Reconcile order data across layers and sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.errors import ReconciliationError
from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import LATE_AFTER_MINS, is_delivered, is_late, order_day
from dishlake.sources.scratch import materialize_with_metrics

_COUNTS = [
    "bronze_rows",
    "added_rows",
    "silver_rows",
    "undelivered_rows",
    "gold_orders",
]


def reconcile_layers(
    orders: DataFrame, restaurants: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile daily row counts and GMV between the raw orders, silver and gold.

    Silver gains rows from join fan-out on duplicate restaurant ids, and gold excludes undelivered orders.
    Raises :class:`ReconciliationError` if any day's counts differ for another reason.
    """
    extra_listings = restaurants.groupBy("restaurant_id").agg(
        (F.count("*") - 1).alias("extra")
    )
    bronze_metrics = orders.groupBy(order_day(), "restaurant_id").agg(
        F.count("*").alias("bronze_rows"),
        F.sum(F.when(is_delivered(), F.col("order_value"))).alias("bronze_gmv"),
    )
    bronze_metrics = bronze_metrics.join(
        extra_listings.filter("extra > 0"), "restaurant_id", "left"
    ).withColumn("added_rows", F.col("bronze_rows") * F.col("extra"))
    silver_metrics = silver.select(
        "dt",
        F.lit(1).alias("silver_rows"),
        F.when(is_delivered(), 0).otherwise(1).alias("undelivered_rows"),
    )
    gold_metrics = gold.selectExpr(
        "dt", "orders_delivered AS gold_orders", "gmv AS gold_gmv"
    )
    daily_totals = (
        bronze_metrics.unionByName(silver_metrics, allowMissingColumns=True)
        .unionByName(gold_metrics, allowMissingColumns=True)
        .groupBy("dt")
        .agg(
            *(F.sum(name).alias(name) for name in (*_COUNTS, "bronze_gmv", "gold_gmv"))
        )
        .fillna(0, _COUNTS)
    )
    is_reconciled = F.expr(
        "bronze_rows + added_rows = silver_rows AND silver_rows - undelivered_rows = gold_orders"
    )
    daily_totals, observed = materialize_with_metrics(
        daily_totals, unexplained=F.count_if(~is_reconciled)
    )
    if observed["unexplained"]:
        example = daily_totals.filter(~is_reconciled).first().asDict()
        raise ReconciliationError(
            f"{observed['unexplained']} days do not add up, such as {example}"
        )
    return daily_totals


def reconcile_feed_with_drops(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders missing from the live feed or the daily drops, or marked delivered in only one.

    Orders placed before the feed's first event arrived are not expected in the feed.
    """
    feed_records = events.select("order_id", F.lit(True).alias("in_feed"), "status")
    drop_records = orders.select(
        "order_id", F.lit(False).alias("in_feed"), "status", "order_ts"
    )
    in_feed = F.col("in_feed")
    per_order = (
        feed_records.unionByName(drop_records, allowMissingColumns=True)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if(in_feed).alias("feed_rows"),
            F.count_if(~in_feed).alias("drop_rows"),
            (F.count_if(in_feed & is_delivered()) > 0).alias("feed_delivered"),
            (F.count_if(~in_feed & is_delivered()) > 0).alias("drop_delivered"),
            F.max("order_ts").alias("placed"),
        )
    )
    feed_start = events.agg(F.min("received_ts")).scalar()
    issue = (
        F.when(F.col("drop_rows") == 0, "missing_in_drops")
        .when(F.col("feed_rows") == 0, "missing_in_feed")
        .when(
            F.col("feed_delivered") > F.col("drop_delivered"), "delivered_only_in_feed"
        )
        .when(
            F.col("drop_delivered") > F.col("feed_delivered"), "delivered_only_in_drops"
        )
    )
    return (
        per_order.filter((F.col("feed_rows") > 0) | (F.col("placed") >= feed_start))
        .select("order_id", issue.alias("issue"), "feed_rows", "drop_rows")
        .dropna(subset="issue")
    )


def audit_late_flag(
    orders: DataFrame, late_after_mins: float = LATE_AFTER_MINS
) -> DataFrame:
    """Compute per-restaurant agreement between the source's late flag and the measured delivery time."""
    has_timestamps = F.col("order_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    flagged_late = F.col("flagged")
    measured_late = F.col("slow")
    return (
        orders.filter(is_delivered())
        .withColumns(
            {
                "flagged": is_late(),
                "slow": F.when(has_timestamps, is_late(late_after_mins)),
            }
        )
        .groupBy("restaurant_id")
        .agg(
            F.count_if(flagged_late & measured_late).alias("both_late"),
            F.count_if(flagged_late & ~measured_late).alias("flag_only"),
            F.count_if(~flagged_late & measured_late).alias("clock_only"),
            F.count_if(~flagged_late & ~measured_late).alias("on_time"),
            F.count_if(measured_late.isNull()).alias("untimed"),
            safe_divide(
                F.count_if(flagged_late == measured_late), F.count(measured_late)
            ).alias("agreement"),
        )
    )
