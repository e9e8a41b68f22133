"""Tests for the batch pipeline and reports on eleven orders with hand-computed expected results."""

import logging
from datetime import date

import pytest

from dishlake.errors import MissingColumnsError
from dishlake.functions.numbers import money_as_double
from dishlake.plans import full_run
from dishlake.plans.bronze import Columns
from dishlake.plans.gold import Rules, compute_city_metrics
from dishlake.plans.publish import to_published_schema
from dishlake.plans.silver import enrich_orders
from dishlake.reports.suite import REPORTS, read_latest_metrics
from dishlake.sources.partitioned import PartitionedTable
from tests.support import (
    assert_same_rows,
    make_df,
    rows_moved,
    collect_rows,
    stopped_at,
    write_files,
)

ORDERS = """\
order_id,restaurant_id,city,status,order_ts,delivered_ts,order_value,late_delivery
1,1,Pune,DELIVERED,2026-04-02 12:00:00,2026-04-02 12:20:00,100.00,0
2,1,Pune,DELIVERED,2026-04-02 13:00:00,2026-04-02 13:40:00,200.50,1
3,1,Pune,DELIVERED,2026-04-02 14:00:00,,50.00,
4,1,Pune,CANCELLED,2026-04-02 15:00:00,,999.00,0
5,2,Pune,DELIVERED,2026-04-02 23:50:00,2026-04-03 00:35:00,350.50,0
6,3,Goa,DELIVERED,2026-04-02 18:00:00,2026-04-02 18:10:30,80.00,1
7,9,Goa,DELIVERED,2026-04-02 19:00:00,2026-04-02 19:30:00,60.00,2
8,1,Goa,DELIVERED,2026-04-03 10:00:00,2026-04-03 10:25:00,,0
9,1,Pune,DELIVERED,2026-04-03 11:00:00,2026-04-03 10:55:00,40.00,0
10,2,Pune,delivered,2026-04-03 12:00:00,2026-04-03 12:15:00,70.00,0
11,2,Pune,DELIVERED,,2026-04-03 13:00:00,30.00,1
"""
RESTAURANTS = """\
restaurant_id,name,cuisine,city
1,Spice Hut,Indian,Delhi
2,Noodle Bar,Chinese,Delhi
3,Spice Hut,Indian,Delhi
4,Idle Cafe,Cafe,Delhi
"""
THU, FRI = date(2026, 4, 2), date(2026, 4, 3)

GOLD = [
    (THU, 1, "Spice Hut", "Indian", "Pune", 3, 350.5, 30.0, 1, 1 / 3, 350.5),
    (THU, 2, "Noodle Bar", "Chinese", "Pune", 1, 350.5, 45.0, 0, 0.0, 350.5),
    (THU, 3, "Spice Hut", "Indian", "Goa", 1, 80.0, 10.5, 1, 1.0, 80.0),
    (THU, 9, None, None, "Goa", 1, 60.0, 30.0, 0, 0.0, 60.0),
    (FRI, 1, "Spice Hut", "Indian", "Pune", 1, 40.0, -5.0, 0, 0.0, 40.0),
    (FRI, 1, "Spice Hut", "Indian", "Goa", 1, None, 25.0, 0, 0.0, None),
    (None, 2, "Noodle Bar", "Chinese", "Pune", 1, 30.0, None, 1, 1.0, 30.0),
]

SORTED_REPORTS = {
    "latest_metrics": [
        (FRI, "Spice Hut", "Goa", None, 0.0),
        (FRI, "Spice Hut", "Pune", 40.0, 0.0),
        (THU, "Spice Hut", "Pune", 350.5, 1 / 3),
        (THU, "Noodle Bar", "Pune", 350.5, 0.0),
        (THU, "Spice Hut", "Goa", 80.0, 1.0),
        (THU, None, "Goa", 60.0, 0.0),
        (None, "Noodle Bar", "Pune", 30.0, 1.0),
    ],
    "gmv_trend_by_city": [
        (THU, "Pune", 701.0, 4),
        (THU, "Goa", 140.0, 2),
        (FRI, "Pune", 40.0, 1),
        (FRI, "Goa", None, 1),
        (None, "Pune", 30.0, 1),
    ],
    "top_restaurants_per_day": [
        (THU, "Noodle Bar", "Pune", 350.5, 1),
        (THU, "Spice Hut", "Pune", 350.5, 1),
        (THU, "Spice Hut", "Goa", 80.0, 3),
        (THU, None, "Goa", 60.0, 4),
        (FRI, "Spice Hut", "Pune", 40.0, 1),
        (FRI, "Spice Hut", "Goa", None, 2),
        (None, "Noodle Bar", "Pune", 30.0, 1),
    ],
    "late_delivery_by_cuisine": [
        ("Chinese", 1, 2, 50.0),
        ("Indian", 2, 6, 33.33),
        (None, 0, 1, 0.0),
    ],
    "city_performance": [
        ("Pune", 2, 6, 771.0, 23.3, 33.3),
        ("Goa", 3, 3, 140.0, 21.8, 33.3),
    ],
    "daily_performance": [
        (FRI, 1, 2, 40.0, 10.0, 0.0),
        (THU, 4, 6, 841.0, 28.9, 33.3),
        (None, 1, 1, 30.0, None, 100.0),
    ],
    "gmv_by_city": [("Pune", 771.0), ("Goa", 140.0)],
    "top_restaurants": [("Spice Hut", 470.5), ("Noodle Bar", 380.5), (None, 60.0)],
}
UNSORTED_REPORTS = {
    "avg_late_rate_by_cuisine": [("Chinese", 0.5), ("Indian", 1 / 3), (None, 0.0)],
    "daily_orders": [(THU, 6), (FRI, 2), (None, 1)],
}


def make_locations(base_dir, orders=ORDERS, restaurants=RESTAURANTS):
    write_files(
        base_dir, {"orders/dt=4-4-2026/drop.csv": orders, "list.csv": restaurants}
    )
    return full_run.Locations(
        *(
            (base_dir / name).as_uri()
            for name in ("orders", "list.csv", "silver", "gold")
        )
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    locations = make_locations(tmp_path_factory.mktemp("run"))
    return locations, full_run.run(spark, locations)


def test_gold_rows_and_counts(finished):
    _, result = finished
    assert_same_rows(money_as_double(result.gold), GOLD)
    assert result.row_counts == {
        "orders": 11,
        "restaurants": 4,
        "silver": 11,
        "gold": 7,
    }


def test_silver_is_plain_parquet_partitioned_by_order_date(spark, finished):
    silver = spark.read.parquet(finished[0].silver)
    daily_counts = silver.groupBy("dt", "drop_date").count()
    assert_same_rows(
        daily_counts,
        [(day, date(2026, 4, 4), n) for day, n in ((THU, 7), (FRI, 3), (None, 1))],
    )


def test_city_metrics_weight_orders_equally(spark, finished):
    metrics = compute_city_metrics(PartitionedTable(spark, finished[0].silver).read())
    assert_same_rows(
        money_as_double(metrics),
        [
            (THU, "Pune", 2, 4, 701.0, 35.0),
            (THU, "Goa", 2, 2, 140.0, 20.25),
            (FRI, "Pune", 1, 1, 40.0, -5.0),
            (FRI, "Goa", 1, 1, None, 25.0),
            (None, "Pune", 1, 1, 30.0, None),
        ],
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_rows_and_sort_order(finished, name):
    report = money_as_double(REPORTS[name](to_published_schema(finished[1].gold)))
    assert_same_rows(
        report, (SORTED_REPORTS | UNSORTED_REPORTS)[name], name in SORTED_REPORTS
    )


def test_failure_is_logged_and_raised_and_rerun_recovers(
    spark, tmp_path, caplog, capsys
):
    locations = make_locations(tmp_path)
    with caplog.at_level(logging.ERROR, "dishlake"), stopped_at(full_run, "build_gold"):
        full_run.run(spark, locations)
    assert "run failed" in caplog.text

    result = full_run.run(spark, locations)
    assert_same_rows(money_as_double(result.gold), GOLD)
    assert spark.read.parquet(locations.silver).count() == 11
    assert "only showing top 5 rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "keep_other_days, days", [(False, {FRI}), (True, {THU, FRI, None})]
)
def test_single_day_run_overwrites_all_partitions_unless_keep_other_days(
    spark, tmp_path, keep_other_days, days
):
    full_run.run(spark, make_locations(tmp_path))
    lines = ORDERS.splitlines()
    friday_locations = make_locations(tmp_path, "\n".join(lines[:1] + lines[8:11]))
    result = full_run.run(spark, friday_locations, keep_other_days=keep_other_days)
    assert_same_rows(
        money_as_double(result.gold), [row for row in GOLD if row[0] in days]
    )


def test_status_and_lateness_rules_are_configurable(spark, tmp_path):
    gold = full_run.run(
        spark, make_locations(tmp_path), Rules("delivered", late_after_mins=14.5)
    ).gold
    assert collect_rows(gold.select("dt", "restaurant_id", "late_count")) == [
        (FRI, 2, 1)
    ]


def test_schema_inference_preserves_string_ids_and_unknown_columns(spark, tmp_path):
    # The unparseable order timestamp is synthetic test data.
    orders = (
        "restaurant_id,city,status,order_ts,delivered_ts,order_value,late_delivery,tip.amount\n"
        "R1,Pune,DELIVERED,2026-04-02 12:00:00,2026-04-02 12:20:00,100,true,1.5\n"
        "R1,Pune,DELIVERED,noon,2026-04-02 12:20:00,50,false,2\n"
    )
    locations = make_locations(
        tmp_path, orders, "restaurant_id,name,cuisine\nR1,Spice Hut,Indian\n"
    )
    gold = full_run.run(spark, locations, columns=Columns.INFERRED).gold
    assert_same_rows(
        gold.select(
            "dt",
            "restaurant_id",
            "restaurant_name",
            "gmv",
            "avg_delivery_mins",
            "late_count",
        ),
        [
            (THU, "R1", "Spice Hut", 100, 20.0, 1),
            (None, "R1", "Spice Hut", 50, None, 0),
        ],
    )
    assert ("tip.amount", "double") in spark.read.parquet(locations.silver).dtypes


def test_column_mode_all_applies_declared_types_and_keeps_extra_columns(
    spark, tmp_path
):
    orders = "restaurant_id,order_value,channel\n001,5,app\nnone,free,web\n"
    locations = make_locations(tmp_path, orders)
    full_run.run(spark, locations, columns=Columns.ALL)
    silver = spark.read.parquet(locations.silver).select(
        "restaurant_name", "order_value", "channel"
    )
    assert_same_rows(silver, [("Spice Hut", 5, "app"), (None, None, "web")])


def test_orders_are_scanned_once_without_broadcast_join(spark, tmp_path, no_broadcast):
    locations = make_locations(tmp_path, "order_id,restaurant_id\n" + "1,1\n" * 5_000)
    with rows_moved(spark) as metrics, stopped_at(full_run, "build_gold"):
        full_run.run(spark, locations)
    assert 5_000 < metrics["read"] < 5_100


def test_empty_orders_produce_zero_row_counts(spark, tmp_path):
    counts = full_run.run(spark, make_locations(tmp_path, "\n")).row_counts
    assert counts == {"orders": 0, "restaurants": 4, "silver": 0, "gold": 0}


@pytest.mark.parametrize("rows, folders", [(2, 1), (3, 2), (7, 3)])
def test_read_latest_metrics_scans_only_latest_partitions(
    spark, finished, rows, folders
):
    latest = read_latest_metrics(PartitionedTable(spark, finished[0].gold), rows)
    assert_same_rows(
        money_as_double(latest), SORTED_REPORTS["latest_metrics"][:rows], ordered=True
    )
    assert len(latest.inputFiles()) == folders


def test_string_join_key_is_cast_to_match_numeric_key(spark):
    orders = make_df(
        spark, {"restaurant_id": "string", "order_ts": "string"}, [("007",), ("seven",)]
    )
    restaurants = make_df(
        spark,
        {"restaurant_id": "int", "name": "string", "cuisine": "string"},
        [(7, "A")],
    )
    enriched = enrich_orders(orders, restaurants).select(
        "restaurant_id", "restaurant_name"
    )
    assert_same_rows(enriched, [(7, "A"), (None, None)])


def test_missing_column_error_includes_column_name(awkward):
    with pytest.raises(
        MissingColumnsError, match="restaurants lack required columns: cuisine"
    ):
        enrich_orders(awkward.orders, awkward.restaurants.drop("cuisine"))
