"""Sliding-window counts of placed, delivered and cancelled orders per city."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.orders import DELIVERED, PLACED
from dishlake.plans.silver import with_date
from dishlake.sources.scratch import cached
from dishlake.streaming.job import (
    StreamJob,
    merge_batch,
    create_empty_df,
    filter_by_changed_keys,
)
from dishlake.streaming.lateness import filter_on_time_events

_COUNTED_STATUSES = {"placed": PLACED, "delivered": DELIVERED, "cancelled": "CANCELLED"}


class StatusWindows(StreamJob):
    """Maintain ``windows``: distinct event counts per status, city and event-time window.

    Events beyond the allowed lateness, based on their own ``received_ts``, are quarantined in ``set_aside``.
    All others are counted regardless of file arrival order. They are deduplicated against the events
    stored in ``sightings`` for nearby dates, so windows are never closed by a watermark.
    """

    feed_schema = schemas.STATUS_EVENTS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_mins: int = 60,
        slide_mins: int = 15,
    ) -> None:
        super().__init__(spark, folder)
        self.window = F.window(
            "event_ts", f"{window_mins} minutes", f"{slide_mins} minutes"
        )
        self.reach_days = -(-window_mins // (24 * 60))
        events = self._sightings(create_empty_df(spark, self.feed_schema))
        self.sightings = self._table("sightings", events)
        self.windows = self._table("windows", self._new_counts(events, events))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._sightings(filter_on_time_events(batch_df, self.folder, batch_id))
        ) as incoming_df:
            days = [
                date.fromisoformat(day)
                for day in self.sightings.partitions_of(incoming_df)
            ]
            scan_days = [
                a
                for a in self.sightings.days()
                if any(abs(a - b).days <= self.reach_days for b in days)
            ]
            existing_df = filter_by_changed_keys(
                self.sightings.read(scan_days), incoming_df, "event_id"
            )
            with cached(self._new_counts(incoming_df, existing_df)) as changes:
                merge_batch(self.windows, changes, self._summed, batch_id)
            # Store events after their counts, so a retry never drops uncounted events as duplicates.
            self.sightings.append(incoming_df)

    def result(self) -> DataFrame:
        return self.windows.read().drop("dt")

    @staticmethod
    def _sightings(events: DataFrame) -> DataFrame:
        counted_events = events.filter(
            F.col("status").isin(*_COUNTED_STATUSES.values())
        )
        return with_date(
            counted_events.select("event_id", "city", "status", "event_ts").distinct(),
            "event_ts",
        )

    def _new_counts(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Count previously unseen event IDs per window, city and status."""
        new_events = (
            incoming_df.withColumn("is_new", F.lit(True))
            .unionByName(existing_df.withColumn("is_new", F.lit(False)))
            .groupBy(self.window, "city", "status", "event_id")
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        status = F.col("status")
        indicators = (
            (status == value).cast("int").alias(name)
            for name, value in _COUNTED_STATUSES.items()
        )
        return self._summed(
            new_events.select(
                F.col("window.start").alias("window_start"), "city", *indicators
            )
        )

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("window_start", "city")
            .agg(*(F.sum(name).alias(name) for name in _COUNTED_STATUSES))
            .withColumn("dt", F.col("window_start").cast("date"))
        )
