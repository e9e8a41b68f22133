"""Detect anomalous orders and daily volumes whose individual values are all valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.times import day_literal, seconds_between
from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import Ordering
from dishlake.operators.totals import aggregate_daily_city_volumes
from dishlake.sources.scratch import materialize, materialize_with_metrics

BASELINE_WEEKS = 4


def detect_city_volume_anomalies(
    orders: DataFrame, min_baseline: float = 5, threshold_ratio: float = 2
) -> DataFrame:
    """Compare each city's daily deliveries with the same-weekday median of the previous four weeks.

    ``verdict`` is too_small, surge, collapse or normal. Days without deliveries count as 0: each
    day's volume is exploded to the later dates it is a baseline for, so those days still get a row.
    """
    volumes, date_range = materialize_with_metrics(
        aggregate_daily_city_volumes(orders), first=F.min("dt"), last=F.max("dt")
    )
    first_day = day_literal(date_range["first"])
    last_day = day_literal(date_range["last"])
    week_offsets = range(BASELINE_WEEKS + 1)
    current_volume, *prior_volumes = (
        F.sum(F.when(F.col("week") == n, F.col("orders")).otherwise(0))
        for n in week_offsets
    )
    median = (
        sum(prior_volumes) - F.least(*prior_volumes) - F.greatest(*prior_volumes)
    ) / 2
    verdict = (
        F.when(F.col("baseline") < min_baseline, "too_small")
        .when(F.col("orders") >= threshold_ratio * F.col("baseline"), "surge")
        .when(threshold_ratio * F.col("orders") <= F.col("baseline"), "collapse")
        .otherwise("normal")
    )
    return (
        volumes.withColumn("week", F.explode(F.lit(list(week_offsets))))
        .withColumn("dt", F.date_add("dt", 7 * F.col("week")))
        .filter(
            F.col("dt").between(F.date_add(first_day, 7 * BASELINE_WEEKS), last_day)
        )
        .groupBy("city", "dt")
        .agg(current_volume.alias("orders"), median.alias("baseline"))
        .filter((F.col("orders") > 0) | (F.col("baseline") > 0))
        .withColumn("verdict", verdict)
    )


def find_duplicate_submissions(
    orders: DataFrame, within_seconds: float = 120
) -> DataFrame:
    """Find orders placed shortly after a different order id with the same customer, restaurant and amount.

    Few such groups have multiple ids, so an aggregation narrows down the candidates before sorting.
    """
    match_keys = ["customer_id", "restaurant_id", "order_value"]
    non_null_orders = orders.select("order_id", *match_keys, "order_ts").dropna()
    duplicate_flags = non_null_orders.groupBy(*match_keys).agg(
        (F.min("order_id") < F.max("order_id")).alias("twice")
    )
    candidates = lookup_join(
        non_null_orders,
        materialize(duplicate_flags.filter("twice")),
        match_keys,
        "left_semi",
    )

    ordering = Ordering(match_keys, ["order_ts", "order_id"])
    return (
        ordering.with_previous(
            ordering.sliced(materialize(candidates.distinct())), "previous"
        )
        .select(
            *non_null_orders.columns,
            F.col("previous.order_id").alias("previous_order_id"),
            seconds_between(F.col("previous.order_ts"), F.col("order_ts")).alias(
                "gap_seconds"
            ),
        )
        .filter(F.col("previous_order_id") != F.col("order_id"))
        .filter(F.col("gap_seconds") <= within_seconds)
        .withColumn("gap_seconds", F.col("gap_seconds").cast("double"))
    )
