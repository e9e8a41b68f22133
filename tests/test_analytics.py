"""Tests for analytics queries on small datasets with hand-computed expected results."""

from datetime import date

import pytest

from dishlake.analytics import demand, queries
from dishlake.definitions import get_sql_definition
from tests.datasets import write_tables
from tests.support import assert_matches_sql, assert_same_rows, at, rows_moved


def test_return_rate_counts_any_later_order_but_ignores_duplicates(spark, tmp_path):
    def make_order(order_id, customer_id, placed_at, status="DELIVERED", late=1):
        fields = {
            "order_ts": at(f"2026-03-{placed_at}"),
            "status": status,
            "late_delivery": late,
        }
        return {"order_id": order_id, "customer_id": customer_id, **fields}

    orders = [
        *(make_order(1, 1, "02 12:00"), make_order(2, 1, "02 18:00", late=0)),
        *(make_order(3, 2, "03 12:00"), make_order(4, 2, "05 12:00", "FAILED")),
        *(
            make_order(5, 3, "03 12:00"),
            make_order(5, 3, "03 12:05"),
            make_order(6, 3, "10 12:01", "CANCELLED"),
        ),
        make_order(7, 4, "20 12:00"),
    ]
    rates = queries.late_delivery_return_rate(
        spark, write_tables(tmp_path, food_orders=orders)
    )
    assert_same_rows(
        rates,
        [(date(2026, 3, 2), True, 3, 2, 2 / 3), (date(2026, 3, 2), False, 1, 0, 0.0)],
    )


def delivery(placed_at, delivered_at, **overrides):
    timestamps = {
        "order_ts": at(f"2026-03-{placed_at}"),
        "delivered_ts": at(f"2026-03-{delivered_at}"),
    }
    return {
        "restaurant_id": 1,
        "city": "Goa",
        "status": "DELIVERED",
        "late_delivery": 0,
        **timestamps,
        **overrides,
    }


def test_open_orders_and_kitchen_load_carry_over_midnight(spark, tmp_path):
    orders = [
        delivery("02 23:30", "03 00:10"),
        delivery("02 23:50", "03 00:40", late_delivery=1),
        delivery("02 23:55", "03 00:40", status="CANCELLED"),
        delivery("03 00:00", "03 00:20"),
        delivery("03 00:10", "03 00:40", late_delivery=1),
    ]
    data_dir = write_tables(tmp_path, food_orders=orders)
    expected_peaks = [
        ("Goa", date(2026, 3, 2), 2, 2, at("2026-03-02 23:50")),
        ("Goa", date(2026, 3, 3), 2, 3, at("2026-03-03 00:00")),
    ]
    assert_same_rows(queries.peak_open_orders(spark, data_dir), expected_peaks)
    expected_loads = [(0, 1, 0.0, 40.0), (1, 1, 1.0, 50.0), (3, 2, 0.5, 25.0)]
    assert_same_rows(queries.kitchen_load_lateness(spark, data_dir), expected_loads)


@pytest.mark.parametrize("crowded_above", [0, 1_000])
def test_open_orders_with_ties_duplicates_and_nulls(
    spark, tmp_path, awkward_dir, monkeypatch, crowded_above
):
    monkeypatch.setattr(demand, "ROWS_PER_SLICE", crowded_above)
    orders = [
        *[delivery("02 12:00", "04 00:02", order_id=1)] * 3,
        delivery("02 12:00", "04 00:01"),
        # More orders are open earlier this day, but the peak is only measured when an order starts.
        delivery("04 00:03", "04 00:05"),
        delivery("04 00:05", "04 09:00"),
        delivery("04 09:00", "04 09:30"),
        delivery("02 12:00", "02 12:00:00.000001", city=None),
        delivery("02 12:00", "02 12:00", city=None),
        delivery("02 12:00", "02 11:00"),
        delivery("02 12:00", "02 13:00", order_ts=None),
        delivery("02 12:00", "02 13:00", delivered_ts=None),
    ]
    expected_peaks = [
        ("Goa", date(2026, 3, 2), 4, 4, at("2026-03-02 12:00")),
        ("Goa", date(2026, 3, 4), 3, 1, at("2026-03-04 00:03")),
        (None, date(2026, 3, 2), 1, 1, at("2026-03-02 12:00")),
    ]
    assert_same_rows(
        queries.peak_open_orders(spark, write_tables(tmp_path, food_orders=orders)),
        expected_peaks,
    )
    edge_case_peaks = queries.peak_open_orders(spark, awkward_dir)
    assert_matches_sql(
        edge_case_peaks, get_sql_definition("peak_open_orders"), awkward_dir
    )


def test_order_start_and_end_events_are_shuffled_once(spark, tmp_path):
    orders = [
        delivery(f"02 12:00:00.{n:06}", f"02 12:30:00.{n:06}") for n in range(2_000)
    ]
    data_dir = write_tables(tmp_path, food_orders=orders)
    with rows_moved(spark) as metrics:
        (row,) = queries.peak_open_orders(spark, data_dir).collect()
    assert row.peak_open == len(orders)
    assert metrics["shuffled"] < 2.1 * len(orders)


def test_simultaneous_orders_do_not_cause_shuffle_skew(spark, tmp_path):
    orders = [delivery("02 12:00", "02 12:30")] * 60_000
    data_dir = write_tables(tmp_path, food_orders=orders)
    with rows_moved(spark) as metrics:
        (row,) = queries.peak_open_orders(spark, data_dir).collect()
    assert row.peak_open == len(orders)
    assert metrics["shuffled"] < 100


def test_late_hotspots_reports_only_most_general_segment(spark, tmp_path):
    hotspot_orders = [
        delivery("02 12:00", "02 13:00", late_delivery=n % 2) for n in range(20)
    ]
    orders = hotspot_orders + [delivery("02 12:00", "02 12:20", city="Pune")] * 60
    hotspots = queries.late_hotspots(spark, write_tables(tmp_path, food_orders=orders))
    assert_same_rows(hotspots, [("Goa", None, None, None, 20, 10, 4.0)])


def test_stage_times_use_earliest_events_and_skip_negative_durations(spark, tmp_path):
    updates = [
        (1, "PLACED", 0),
        (1, "ACCEPTED", 2),
        (1, "ACCEPTED", 9),
        (1, "PICKED_UP", 12),
    ]
    updates += [
        (1, "DELIVERED", 30),
        (2, "PLACED", 1),
        (2, "ACCEPTED", 5),
        (2, "PICKED_UP", 4),
    ]
    events = [
        (n, n, 1, "Goa", status, at(f"2026-03-02 12:{minute:02}"))
        for n, status, minute in updates
    ]
    stages = queries.order_stage_times(
        spark, write_tables(tmp_path, order_status_events=events)
    )
    expected = [
        ("Goa", "accept", 2, 3.0),
        ("Goa", "prepare", 1, 10.0),
        ("Goa", "ride", 1, 18.0),
    ]
    assert_same_rows(stages, expected)
