"""Track per-order state from a stream with late, duplicate and out-of-order events.

Order state consists of min and max aggregates over events, so it is independent of arrival order.
Each batch therefore appends only the changed orders, and the changes are merged on read.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.orders import (
    DELIVERED,
    LATE_AFTER_MINS,
    PLACED,
    delivery_minutes,
)
from dishlake.functions.times import minutes
from dishlake.sources.scratch import materialize
from dishlake.streaming.job import StreamJob, create_empty_df, filter_by_changed_keys
from dishlake.streaming.lateness import filter_on_time_events
from dishlake.streaming.state_log import StateLog

_TERMINAL_STATUSES = (DELIVERED, "CANCELLED", "FAILED")


class OrderStates(StreamJob):
    """Maintain each order's latest status and delivery time in ``states``."""

    feed_schema = schemas.STATUS_EVENTS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        events = self.prepare(create_empty_df(spark, self.feed_schema))
        self.states = StateLog.at(
            f"{folder}/states", "order_id", self._combined, events
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["order_id", "status", "event_ts"]).select(
            "order_id",
            "status",
            F.col("event_ts").alias("status_ts"),
            "event_id",
            _event_time_for_statuses(PLACED).alias("placed_ts"),
            _event_time_for_statuses(DELIVERED).alias("delivered_ts"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.states.read()
            .drop("event_id")
            .withColumn("delivery_mins", delivery_minutes("placed_ts"))
        )

    @staticmethod
    def _combined(states: DataFrame) -> DataFrame:
        latest = F.max(F.struct("status_ts", "event_id", "status"))
        return states.groupBy("order_id").agg(
            *(latest[name].alias(name) for name in ("status", "status_ts", "event_id")),
            F.min("placed_ts").alias("placed_ts"),
            F.min("delivered_ts").alias("delivered_ts"),
        )


class OverdueAlerts(StreamJob):
    """Maintain ``alerts`` for orders not closed within ``due_after_mins`` of being placed.

    The event-time clock is the latest on-time event across all orders, so an order with no new events
    triggers an alert once the stream passes its due time. An alert is retracted if a terminal event from
    before that time arrives later. Events beyond the allowed lateness are quarantined in ``set_aside``.
    """

    feed_schema = schemas.STATUS_EVENTS

    def __init__(
        self, spark: SparkSession, folder: str, due_after_mins: int = LATE_AFTER_MINS
    ) -> None:
        super().__init__(spark, folder)
        self.due_after_mins = due_after_mins
        template_df = self._milestones(create_empty_df(spark, self.feed_schema))
        self.progress = StateLog.at(
            f"{folder}/progress", "order_id", self._combined, template_df
        )
        self.alerts = StateLog.at(
            f"{folder}/alerts", "order_id", self._combined, template_df
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The clock is recorded last, so it also serves as the batch's commit marker.
        clock_journal = self.alerts.table.journal("clock")
        if clock_journal.details(str(batch_id)):
            return
        on_time_events = filter_on_time_events(batch_df, self.folder, batch_id)
        changes = self._milestones(on_time_events)
        self.progress.upsert(changes, batch_id)
        self.alerts.table.recover()

        prev_entry = clock_journal.details(str(batch_id - 1))
        prev_clock = (
            datetime.fromisoformat(prev_entry["clock"]) if prev_entry else datetime.min
        )
        clock = max(
            prev_clock, on_time_events.agg(F.max("event_ts")).first()[0] or prev_clock
        )
        newly_due = self.progress.entries().filter(
            self._is_due(clock) & ~self._is_due(prev_clock)
        )
        candidate_ids = materialize(
            changes.select("order_id").union(newly_due.select("order_id")).distinct()
        )
        states = materialize(
            self._combined(
                filter_by_changed_keys(
                    self.progress.entries(), candidate_ids, "order_id"
                )
            )
        )
        existing_alerts = filter_by_changed_keys(
            self.alerts.entries(), candidate_ids, "order_id"
        )
        overdue = states.filter(self._is_due(clock) & self._is_open())
        self.alerts.upsert(
            overdue.union(states.join(existing_alerts, "order_id", "left_semi")),
            batch_id,
        )
        clock_journal.record(str(batch_id), clock=clock.isoformat())

    def result(self) -> DataFrame:
        active_alerts = self.alerts.read().filter(self._is_open())
        return active_alerts.select(
            "order_id", "placed_ts", self._due_time().alias("due_ts")
        )

    @staticmethod
    def _milestones(events: DataFrame) -> DataFrame:
        is_milestone = F.col("order_id").isNotNull() & F.col("status").isin(
            PLACED, *_TERMINAL_STATUSES
        )
        return events.filter(is_milestone).select(
            "order_id",
            _event_time_for_statuses(PLACED).alias("placed_ts"),
            _event_time_for_statuses(*_TERMINAL_STATUSES).alias("closed_ts"),
        )

    @staticmethod
    def _combined(progress: DataFrame) -> DataFrame:
        return progress.groupBy("order_id").agg(
            F.min("placed_ts").alias("placed_ts"), F.min("closed_ts").alias("closed_ts")
        )

    def _due_time(self) -> Column:
        return F.col("placed_ts") + minutes(self.due_after_mins)

    def _is_due(self, clock: datetime) -> Column:
        """Return whether the due time has passed, comparing ``placed_ts`` directly to allow data skipping."""
        clock_ts = F.lit(clock.isoformat()).cast("timestamp_ntz")
        return F.col("placed_ts") < clock_ts - minutes(self.due_after_mins)

    def _is_open(self) -> Column:
        return F.col("closed_ts").isNull() | (F.col("closed_ts") > self._due_time())


def _event_time_for_statuses(*statuses: str) -> Column:
    return F.when(F.col("status").isin(*statuses), F.col("event_ts"))
