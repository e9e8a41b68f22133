"""Entry points for running the data quality jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from dishlake.functions.numbers import money_as_double
from dishlake.plans.full_run import rebuild_layers
from dishlake.plans.workspace import create_temp_table
from dishlake.quality import anomalies, profiles, reconciliation
from dishlake.quality.cities import clean_cities
from dishlake.quality.quarantine import load_with_quarantine, validate_orders
from dishlake.sources.inputs import Inputs
from dishlake.sources.scratch import new_output_path


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order CSV drops with strict parsing and return invalid lines with their location and reason."""
    lines = Inputs(spark, data_dir).order_lines
    return load_with_quarantine(
        lines, new_output_path(spark, "strict-load")
    ).quarantined


def orders_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders before enrichment and return the quarantined ones with their failure reasons."""
    inputs = Inputs(spark, data_dir)
    result = validate_orders(
        inputs.orders, inputs.restaurants, new_output_path(spark, "validation")
    )
    return result.quarantined.select(
        "order_id", "restaurant_id", "order_ts", "drop_date", "reasons"
    )


def drop_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and distinct values per column in each daily drop to detect upstream problems."""
    return profiles.profile_columns(Inputs(spark, data_dir).orders)


def drop_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days it takes for all of a day's orders to arrive."""
    return profiles.compute_arrival_lag(Inputs(spark, data_dir).orders)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile daily row counts and GMV across the layers."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders
    restaurants = inputs.restaurants
    silver = create_temp_table(spark, "silver")
    gold = create_temp_table(spark, "gold")
    rebuild_layers(orders, restaurants, silver, gold)
    daily_totals = reconciliation.reconcile_layers(
        orders, restaurants, silver.read(), gold.read()
    )
    return money_as_double(daily_totals)


def feed_drop_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the live status feed and the daily drops."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_feed_with_drops(inputs.status_events, inputs.orders)


def late_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's late flag with the 30-minute delivery SLA for each restaurant."""
    return reconciliation.audit_late_flag(Inputs(spark, data_dir).orders)


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders with standardized city names and return the stored mapping."""
    mapping, _ = clean_cities(
        Inputs(spark, data_dir).orders, new_output_path(spark, "cities")
    )
    return mapping


def city_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and dips in each city's deliveries relative to the same weekday in prior weeks."""
    return anomalies.detect_city_volume_anomalies(Inputs(spark, data_dir).orders)


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were probably submitted twice under different ids."""
    return money_as_double(
        anomalies.find_duplicate_submissions(Inputs(spark, data_dir).orders)
    )
