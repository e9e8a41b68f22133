"""Approximate query entry points that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from dishlake.estimates import active_counts, sampling, sketches
from dishlake.sources.inputs import Inputs
from dishlake.sources.scratch import new_output_path, store


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate 28-day active restaurants and customers per city."""
    daily_sketches = active_counts.build_daily_sketches(Inputs(spark, data_dir).orders)
    return active_counts.estimate_active_trailing(
        store(daily_sketches, new_output_path(spark, "summaries"))
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per city and week."""
    return sketches.weekly_percentiles(Inputs(spark, data_dir).orders)


def approx_busiest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which restaurants account for at least one percent of a city's deliveries."""
    return sketches.busiest_restaurants(Inputs(spark, data_dir).orders)


def city_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 delivered orders per city, with sampling weights."""
    return sampling.audit_sample(Inputs(spark, data_dir).orders)
