"""Entry points for running the reports on a directory of input tables. Each builds the gold table first."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.functions.numbers import money_as_double
from dishlake.plans.publish import to_published_schema
from dishlake.plans.workspace import publish_to_new_database, build_temp_gold
from dishlake.reports import standard
from dishlake.reports.suite import read_latest_metrics, refresh_reports
from dishlake.sources.inputs import Inputs
from dishlake.sources.scratch import new_output_path


def _run_report_query(
    report: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return money_as_double(
        report(to_published_schema(build_temp_gold(Inputs(spark, data_dir)).read()))
    )


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten gold rows from the most recent days."""
    return money_as_double(
        read_latest_metrics(build_temp_gold(Inputs(spark, data_dir)))
    )


def gmv_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GMV and delivered orders per city."""
    return _run_report_query(standard.gmv_trend_by_city, spark, data_dir)


def top_restaurants_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five restaurants by GMV for each day, including ties."""
    return _run_report_query(standard.top_restaurants_per_day, spark, data_dir)


def late_delivery_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of late deliveries per cuisine."""
    return _run_report_query(standard.late_delivery_by_cuisine, spark, data_dir)


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active restaurants, orders, revenue, delivery time and late rate per city."""
    return _run_report_query(standard.city_performance, spark, data_dir)


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active restaurants, orders, revenue, delivery time and late rate per day."""
    return _run_report_query(standard.daily_performance, spark, data_dir)


def gmv_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total GMV per city across all days."""
    return _run_report_query(standard.gmv_by_city, spark, data_dir)


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurant names by total GMV across all days."""
    return _run_report_query(standard.top_restaurants, spark, data_dir)


def avg_late_rate_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean late rate per cuisine, weighting each (restaurant, city, day) equally."""
    return _run_report_query(standard.avg_late_rate_by_cuisine, spark, data_dir)


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of delivered orders per day."""
    return _run_report_query(standard.daily_orders, spark, data_dir)


def report_suite_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold once, write all ten reports from it, and return the row count written for each."""
    published = publish_to_new_database(build_temp_gold(Inputs(spark, data_dir)))
    reports = refresh_reports(published.read(), new_output_path(spark, "reports"))
    counts = (
        df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, df in reports.items()
    )
    return reduce(DataFrame.union, counts)
