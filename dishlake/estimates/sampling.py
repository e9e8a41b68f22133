"""Order sampling for manual audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishlake.functions.orders import is_delivered


def audit_sample(orders: DataFrame, sample_size: int = 50, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``sample_size`` delivered order ids per city, with a sampling ``weight``.

    The ids with the smallest hashes are selected, so the sample is deterministic for a given ``seed``
    regardless of row order, duplicates or retries. Each task keeps only its local bottom-k before the shuffle.
    """
    candidates = (
        orders.filter(is_delivered() & F.col("order_id").isNotNull())
        .select("city", "order_id")
        .distinct()
    )
    hash_window = Window.partitionBy("city").orderBy(
        F.xxhash64(F.lit(seed), "city", "order_id"), "order_id"
    )
    sampled = candidates.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= sample_size
    )
    city_counts = candidates.groupBy(F.col("city").alias("counted")).agg(
        F.count("*").alias("city_orders")
    )
    return sampled.join(city_counts, F.col("city").eqNullSafe(F.col("counted"))).select(
        "city",
        "order_id",
        "city_orders",
        F.greatest(F.col("city_orders") / sample_size, F.lit(1.0)).alias("weight"),
    )
