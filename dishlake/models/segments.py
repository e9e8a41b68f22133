"""Cluster restaurants by order volume, average order value and late rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.numbers import safe_divide
from dishlake.operators.totals import aggregate_delivery_totals, late_order_rate
from dishlake.sources.scratch import materialize, materialize_with_metrics, store

_MAX_FIT_ATTEMPTS = 20


def segment_restaurants(
    orders: DataFrame, model_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each restaurant's metrics and its k-means ``segment``, numbered from 1.

    Saves the ``scaling`` of the three features and the cluster ``centres`` to ``model_dir``, which
    is sufficient to assign a new restaurant to a segment.
    """
    totals = aggregate_delivery_totals(
        orders.dropna(subset=["restaurant_id", "order_value"]), "restaurant_id"
    )
    metrics = materialize(
        totals.select(
            "restaurant_id",
            "orders_delivered",
            safe_divide("gmv", "orders_delivered").alias("avg_order_value"),
            late_order_rate().alias("late_rate"),
        )
    )
    features = {
        "log_orders": F.log("orders_delivered"),
        "avg_order_value": F.col("avg_order_value"),
        "late_rate": F.col("late_rate"),
    }
    feature_stats = (
        F.struct(
            F.avg(value).alias("mean"), F.stddev_pop(value).alias("deviation")
        ).alias(name)
        for name, value in features.items()
    )
    scaling = store(metrics.agg(*feature_stats), f"{model_dir}/scaling").first()
    scaled_features = F.array(
        *(_standardize(value, *scaling[name]) for name, value in features.items())
    )
    clustered = _with_segments(
        metrics.withColumn("point", scaled_features), num_segments
    )

    means = (
        F.avg(F.col("point")[index]).alias(name) for index, name in enumerate(features)
    )
    store(
        clustered.groupBy("segment").agg(F.count("*").alias("members"), *means),
        f"{model_dir}/centres",
    )
    return clustered.drop("point")


def _standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score, or 0 if the standard deviation is missing or within rounding error of zero."""
    if not stddev or stddev < 1e-12 * abs(mean):
        return F.lit(0.0)
    return (value - mean) / stddev


def _with_segments(points: DataFrame, num_segments: int) -> DataFrame:
    distinct_points, metrics = materialize_with_metrics(
        points.groupBy("point").count(), points=F.count("*")
    )
    num_segments = min(num_segments, metrics["points"])
    if num_segments <= 1:
        return points.withColumn("segment", F.lit(1))
    features = array_to_vector(F.col("point"))
    model = _fit_kmeans(distinct_points.withColumn("features", features), num_segments)
    clustered = model.transform(points.withColumn("features", features))
    return clustered.select(*points.columns, (F.col("prediction") + 1).alias("segment"))


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new random initialization if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            weightCol="count",
            initMode="random" if attempt else "k-means||",
            seed=attempt,
            maxIter=200,
            tol=5e-3,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise RuntimeError(
        f"no start out of {_MAX_FIT_ATTEMPTS} filled all {num_segments} segments"
    )
