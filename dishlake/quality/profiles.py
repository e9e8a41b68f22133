"""Profile the daily drops to detect drift in the feed."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.numbers import safe_divide
from dishlake.functions.orders import order_day
from dishlake.session import default_settings
from dishlake.sources.scratch import materialize

# Value counts take 10 to 20 times their shuffle size in memory, so Spark's default 64 MB partitions would spill.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def profile_columns(
    orders: DataFrame, columns: Iterable[str] = schemas.ORDER_STATE
) -> DataFrame:
    """Compute row, null and exact distinct counts and the top value's frequency per drop and column.

    Each column is scanned and aggregated separately, so a task holds the values of only one column.
    This suits columnar formats; materialize ``orders`` first if it is expensive to compute.
    """

    def count_values(name: str) -> DataFrame:
        return (
            orders.groupBy("drop_date", F.col(name).alias("value"))
            .agg(F.count("*").alias("rows"))
            .withColumns(
                {"column_name": F.lit(name), "has_value": F.col("value").isNotNull()}
            )
            .drop("value")
        )

    frequencies = reduce(DataFrame.union, map(count_values, columns))
    has_value = F.col("has_value")
    profile = (
        frequencies.groupBy("drop_date", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(has_value, 0).otherwise(F.col("rows"))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.when(has_value, F.col("rows")).otherwise(0)).alias("top_count"),
        )
        .withColumn("null_rate", safe_divide("null_count", "row_count"))
    )
    with default_settings(orders.sparkSession, _SMALL_PARTITION_CONF):
        return materialize(profile)


def compute_arrival_lag(orders: DataFrame) -> DataFrame:
    """Compute the cumulative share of each day's orders received by ``lag_days``, to show when it is complete."""
    day_window = Window.partitionBy("dt")
    return (
        orders.filter(F.col("order_ts").isNotNull())
        .groupBy(order_day(), F.datediff("drop_date", order_day()).alias("lag_days"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "arrived_rows", F.sum("row_count").over(day_window.orderBy("lag_days"))
        )
        .withColumn(
            "arrived_share",
            safe_divide("arrived_rows", F.sum("row_count").over(day_window)),
        )
    )
