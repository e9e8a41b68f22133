"""Full rankings. Unlike top-N queries they cannot prune rows early, so the sort is range-partitioned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import Ordering
from dishlake.operators.totals import aggregate_delivery_totals
from dishlake.sources.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 16


def with_daily_rank(gold: DataFrame) -> DataFrame:
    """Add ``rank``: 1 plus the number of gold rows with higher GMV on the same day. Null GMV ranks last.

    Only each day's distinct GMV values are sorted; the ranks are then joined back to the gold rows.
    """
    gmv = F.col("gmv")
    gmv_counts = (
        gold.groupBy("dt", "gmv")
        .count()
        .withColumns({"valueless": gmv.isNull(), "less": -gmv})
    )
    gmv_desc = Ordering(["dt"], ["valueless", "less"])
    log_bucket = F.signum("less") * F.floor(_BUCKETS_PER_LOG_UNIT * F.log1p(F.abs(gmv)))
    gmv_counts = gmv_desc.sliced(
        gmv_counts, by=F.coalesce(log_bucket.cast("int"), F.lit(2**31 - 1))
    )
    ranks = gmv_desc.with_running_sums(gmv_counts, at_least=F.col("count")).select(
        "dt", "gmv", (F.col("at_least") - F.col("count") + 1).alias("rank")
    )
    return lookup_join(gold, materialize(ranks), ["dt", "gmv"], nulls_match=True)


def gmv_concentration(orders: DataFrame) -> DataFrame:
    """Rank all restaurants by descending GMV, with their cumulative share of total GMV."""
    sales = aggregate_delivery_totals(
        orders.dropna(subset="restaurant_id"), "restaurant_id"
    )
    sales = sales.select("restaurant_id", F.zeroifnull("gmv").alias("gmv"))
    gmv_desc = Ordering([], ["less", "restaurant_id"])
    sales = gmv_desc.sliced(sales.withColumn("less", -F.col("gmv")))
    return gmv_desc.with_running_sums(
        sales, place=F.lit(1), cumulative_gmv=F.col("gmv")
    ).select(
        "restaurant_id",
        "gmv",
        "place",
        "cumulative_gmv",
        safe_divide("cumulative_gmv", sales.agg(F.sum("gmv")).scalar()).alias(
            "cumulative_share"
        ),
    )
