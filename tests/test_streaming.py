"""Tests that streaming results are independent of input batching, arrival order and restarts."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from dishlake import schemas
from dishlake.definitions import get_sql_definition
from dishlake.functions.numbers import money_as_double
from dishlake.streaming import state_log
from dishlake.streaming.incidents import LateIncidents
from dishlake.streaming.landing import CsvDropsToSilver, EventLanding
from dishlake.streaming.order_tracking import OrderStates, OverdueAlerts
from dishlake.streaming.sales import CityLeaderboard, LiveGold
from dishlake.streaming.status_windows import StatusWindows
from tests.datasets import make_arrow_table, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    rows_moved,
    collect_rows,
    write_files,
)

NOON = at("2026-03-08 12:00")


class Inbox:
    """Test harness that writes input files one at a time and restarts the job for each delivery."""

    def __init__(self, job, folder):
        self.job, self.folder = job, folder / "inbox"
        self.folder.mkdir()

    def land(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.job.feed_schema, rows),
            self.folder / f"{file_index}.parquet",
        )

    def deliver(self, rows):
        self.land(rows)
        return self.catch_up()

    def catch_up(self):
        self.job.run(self.job.feed(str(self.folder)))
        return self.job.result()

    def die_before_committing(self, monkeypatch):
        """Simulate a crash after the next micro-batch's writes but before its checkpoint commit."""
        original_apply = self.job.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patched.setattr(self.job, "apply", apply_then_fail)
            self.catch_up()


def make_event(order_id, status, offset_minutes, delay=0):
    event_ts = NOON + timedelta(minutes=offset_minutes)
    return (
        order_id,
        order_id,
        1,
        "Pune",
        status,
        event_ts,
        event_ts + timedelta(minutes=delay),
    )


@pytest.mark.parametrize(
    "job_type, name",
    [
        (LiveGold, "daily_restaurant_metrics"),
        (CityLeaderboard, "stream_city_leaderboard"),
        (LateIncidents, "stream_late_incidents"),
        (EventLanding, "stream_event_dedup"),
        (OrderStates, "stream_order_state"),
        (OverdueAlerts, "stream_overdue_orders"),
        (StatusWindows, "stream_city_status_windows"),
    ],
)
def test_result_matches_sql_after_out_of_order_batches_and_restart(
    spark, tmp_path, monkeypatch, awkward, awkward_dir, job_type, name
):
    job = job_type(
        spark, str(tmp_path), *([awkward.restaurants] if job_type is LiveGold else [])
    )
    reads_events = job.feed_schema == schemas.STATUS_EVENTS
    rows = generate_edge_case_tables()[
        "order_status_events" if reads_events else "food_orders"
    ]
    random.Random(8).shuffle(rows)
    monkeypatch.setattr(state_log, "RUNS_PER_MERGE", 2)

    inbox = Inbox(job, tmp_path)
    inbox.deliver(rows[:250])
    inbox.land(rows[250:500])
    inbox.die_before_committing(monkeypatch)
    result_df = inbox.deliver(rows[500:])
    assert_matches_sql(
        money_as_double(result_df), get_sql_definition(name), awkward_dir
    )

    if job_type in (OverdueAlerts, StatusWindows):
        quarantine_filter = (
            "event_ts IS NULL OR event_ts < received_ts - INTERVAL 1 HOUR"
        )
        quarantined_df = spark.read.parquet(str(tmp_path / "set_aside")).drop("batch")
        assert_same_rows(
            quarantined_df, awkward.status_events.filter(quarantine_filter)
        )


def test_csv_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, monkeypatch
):
    restaurants_df = make_df(spark, schemas.RESTAURANTS, [(1, "Spice Hut")])
    inbox = Inbox(CsvDropsToSilver(spark, str(tmp_path), restaurants_df), tmp_path)
    write_files(
        inbox.folder, {"dt=8-3-2026/a.csv": "order_id,restaurant_id\n1,1\n1,1\n"}
    )
    inbox.catch_up()
    write_files(
        inbox.folder, {"dt=9-3-2026/b [1] 5%.csv": "restaurant_id,order_id\n9,2\n"}
    )
    os.utime(inbox.folder / "dt=9-3-2026/b [1] 5%.csv", (1e9, 1e9))
    inbox.die_before_committing(monkeypatch)
    silver_df = inbox.catch_up().select("order_id", "restaurant_name")
    assert_same_rows(silver_df, [(1, "Spice Hut"), (1, "Spice Hut"), (2, None)])


def test_late_arriving_record_merges_two_incidents_across_midnight(spark, tmp_path):
    def make_late_deliveries(*timestamps):
        order = {"restaurant_id": 1, "status": "DELIVERED", "late_delivery": 1}
        return [{**order, "delivered_ts": at(f"2026-03-{ts}")} for ts in timestamps]

    inbox = Inbox(LateIncidents(spark, str(tmp_path)), tmp_path)
    assert (
        inbox.deliver(
            make_late_deliveries("01 23:00", "01 23:20", "02 00:20", "02 00:30")
        ).count()
        == 2
    )
    merged_incidents = [(1, at("2026-03-01 23:00"), at("2026-03-02 00:30"), 5, None)]
    assert (
        collect_rows(inbox.deliver(make_late_deliveries("01 23:50")))
        == merged_incidents
    )
    assert inbox.job.runs.partitions() == ["2026-03-02"]


def test_alerts_fire_for_stalled_orders_and_are_retracted_by_late_events(
    spark, tmp_path
):
    inbox = Inbox(OverdueAlerts(spark, str(tmp_path)), tmp_path)

    def get_alerted_ids_after(*events):
        return sorted(order_id for order_id, *_ in collect_rows(inbox.deliver(events)))

    assert (
        get_alerted_ids_after(
            make_event(1, "PLACED", 0),
            make_event(2, "PLACED", 0),
            make_event(3, "PLACED", 30),
        )
        == []
    )
    assert get_alerted_ids_after(make_event(9, "ACCEPTED", 31)) == [1, 2]
    assert get_alerted_ids_after(
        make_event(2, "DELIVERED", 30, delay=60),
        make_event(1, "DELIVERED", 29, delay=61),
    ) == [1]
    assert get_alerted_ids_after(make_event(9, "ACCEPTED", 5 * 24 * 60)) == [1, 3]


def test_window_accepts_events_within_allowed_lateness_after_time_advances(
    spark, tmp_path
):
    inbox = Inbox(StatusWindows(spark, str(tmp_path)), tmp_path)
    inbox.land(
        [
            make_event(1, "PLACED", 0),
            make_event(2, "PLACED", 600, delay=-600),
            make_event(5, "PLACED", 3_000),
        ]
    )
    inbox.land([make_event(3, "PLACED", 1)])
    inbox.land(
        [make_event(1, "PLACED", 0, delay=60), make_event(4, "PLACED", 2, delay=60)]
    )
    inbox.job.run(inbox.job.feed(str(inbox.folder), files_per_batch=1))
    assert (NOON, "Pune", 3, 0, 0) in collect_rows(inbox.job.result())


@pytest.mark.parametrize(
    "job_type, expected", [(OrderStates, 2_001), (OverdueAlerts, 1_999)]
)
def test_single_event_in_large_partition_has_low_write_amplification(
    spark, tmp_path, job_type, expected
):
    inbox = Inbox(job_type(spark, str(tmp_path)), tmp_path)
    inbox.deliver(
        [make_event(n, "PLACED", 0) for n in range(2_000)]
        + [make_event(-1, "ACCEPTED", 40)]
    )
    with rows_moved(spark) as row_counts:
        result_df = inbox.deliver([make_event(7, "DELIVERED", 20, delay=25)])
    assert 0 < row_counts["written"] <= 5
    assert result_df.count() == expected
