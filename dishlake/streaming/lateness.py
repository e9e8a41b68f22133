"""Allowed-lateness filtering for the status events used in live alerts and counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.times import minutes
from dishlake.sources.scratch import store

MAX_DELAY_MINS = 60


def is_within_allowed_lateness(max_delay_mins: int = MAX_DELAY_MINS) -> Column:
    """Return whether an event arrived within ``max_delay_mins``. Null timestamps yield false, never null."""
    is_on_time = F.col("event_ts") >= F.col("received_ts") - minutes(max_delay_mins)
    return F.coalesce(is_on_time, F.lit(False))


def filter_on_time_events(batch_df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Return the batch's on-time events and quarantine the rest in ``set_aside`` under the job's folder."""
    store(
        batch_df.filter(~is_within_allowed_lateness()),
        f"{folder}/set_aside/batch={batch_id}",
    )
    return batch_df.filter(is_within_allowed_lateness())
