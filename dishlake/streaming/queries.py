"""Entry points for running the streaming jobs on a folder of input tables.

Each function replays a full table as a stream, restarting midway, and returns the job's final
output, which is stored in a new folder under the checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from dishlake import schemas
from dishlake.functions.numbers import money_as_double
from dishlake.plans import bronze
from dishlake.plans.workspace import restore_temp_csv
from dishlake.sources.inputs import Inputs
from dishlake.sources.scratch import new_output_path
from dishlake.streaming.incidents import LateIncidents
from dishlake.streaming.landing import CsvDropsToSilver, EventLanding
from dishlake.streaming.order_tracking import OrderStates, OverdueAlerts
from dishlake.streaming.replay import replay_csv_files, replay_rows
from dishlake.streaming.sales import CityLeaderboard, LiveGold
from dishlake.streaming.status_windows import StatusWindows


def stream_csv_drops_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order CSV files as they arrive, enrich them and append them to silver."""
    inputs = Inputs(spark, data_dir)
    restaurants_path = restore_temp_csv(inputs.restaurant_lines)
    restaurants = bronze.load_restaurants(spark, restaurants_path).parsed_once().rows
    job = CsvDropsToSilver(spark, new_output_path(spark, "live-silver"), restaurants)
    silver = replay_csv_files(job, inputs.order_lines)
    return money_as_double(
        silver.select(*schemas.ORDER_STATE, "dt", "restaurant_name", "cuisine")
    )


def stream_gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily restaurant metrics as orders arrive."""
    inputs = Inputs(spark, data_dir)
    job = LiveGold(spark, new_output_path(spark, "live-gold"), inputs.restaurants)
    return money_as_double(
        replay_rows(job, inputs.orders, "drop_date").drop("gmv_rounded")
    )


def stream_city_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five restaurants by GMV for each city and day."""
    job = CityLeaderboard(spark, new_output_path(spark, "leaderboard"))
    return money_as_double(
        replay_rows(job, Inputs(spark, data_dir).orders, "drop_date")
    )


def stream_late_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each restaurant's late deliveries into incidents using a 30-minute gap."""
    job = LateIncidents(spark, new_output_path(spark, "incidents"))
    return money_as_double(
        replay_rows(job, Inputs(spark, data_dir).orders, "drop_date")
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate status events."""
    job = EventLanding(spark, new_output_path(spark, "events"))
    return replay_rows(job, Inputs(spark, data_dir).status_events, "received_ts")


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's current status and delivery time."""
    job = OrderStates(spark, new_output_path(spark, "order-states"))
    return replay_rows(job, Inputs(spark, data_dir).status_events, "received_ts")


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every order that is still open 30 minutes after it was placed."""
    job = OverdueAlerts(spark, new_output_path(spark, "overdue"))
    return replay_rows(job, Inputs(spark, data_dir).status_events, "received_ts")


def stream_city_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, delivered and cancelled orders per city in one-hour windows sliding every 15 minutes."""
    job = StatusWindows(spark, new_output_path(spark, "status-windows"))
    return replay_rows(job, Inputs(spark, data_dir).status_events, "received_ts")
