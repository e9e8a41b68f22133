"""Tests that query plans scale and that the large-data code paths produce the same results."""

import re

import pytest

from dishlake.definitions import get_sql_definition
from dishlake.operators import asof, joins, ordered
from dishlake.plans.workspace import publish_to_new_database, build_temp_gold
from dishlake.registry import discover_queries
from tests.datasets import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, at, get_executed_plan, rows_moved

QUERIES = discover_queries()


def test_gold_pushes_down_status_filter_and_shuffles_once(spark, small_dir):
    plan = get_executed_plan(QUERIES["daily_restaurant_metrics"](spark, small_dir))
    assert "EqualTo(status,DELIVERED)" in plan
    assert "note#" not in plan and "address#" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["top_restaurants_per_day", "city_audit_sample"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize("name", ["latest_metrics", "top_restaurants"])
def test_top_ten_reports_avoid_global_sort(spark, awkward_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_date_filter_prunes_partitions_of_published_table(awkward):
    filtered_df = (
        publish_to_new_database(build_temp_gold(awkward))
        .read()
        .filter("dt = '2026-03-08'")
    )
    assert {path.split("/")[-2] for path in filtered_df.inputFiles()} == {
        "dt=2026-03-08"
    }


@pytest.mark.parametrize(
    "name", ["delivery_time_prediction", "late_delivery_prediction"]
)
def test_models_scan_orders_at_most_four_times(spark, tmp_path, no_broadcast, name):
    orders = generate_edge_case_tables()["food_orders"][:40] * 500
    data_dir = write_tables(tmp_path, food_orders=orders)
    with rows_moved(spark) as metrics:
        predictions_df = QUERIES[name](spark, data_dir)
    assert metrics["read"] - predictions_df.count() < 4.1 * len(orders)


def test_cleaned_run_scans_orders_at_most_five_times(spark, tmp_path, no_broadcast):
    base_order = {
        "restaurant_id": 1,
        "city": "Goa",
        "status": "DELIVERED",
        "order_value": 10,
        "late_delivery": 0,
    }
    order_ts = at("2026-03-02 12:00")
    base_order |= {
        "order_ts": order_ts,
        "delivered_ts": order_ts,
        "drop_date": order_ts.date(),
    }
    orders = [{**base_order, "order_id": n if n % 100 else None} for n in range(5_000)]
    data_dir = write_tables(
        tmp_path, food_orders=orders, restaurants=[(1, "Spice Hut")]
    )
    with rows_moved(spark) as metrics:
        QUERIES["cleaned_layers_run"](spark, data_dir)
    # One scan of raw orders, three of validated orders (quarantine, counts, silver) and one of silver for gold.
    assert metrics["read"] < 5.1 * len(orders)


def test_recent_days_scan_reads_seven_partitions(spark, small_dir):
    files = QUERIES["gold_recent_days_scan"](spark, small_dir).inputFiles()
    assert len({path.split("/")[-2] for path in files}) == 7


@pytest.mark.parametrize(
    "name",
    [
        "medallion_full_run",
        "gold_daily_restaurant_metrics",
        "order_corrections_merge",
        "cleaned_layers_run",
        "warehouse_star_export",
        "restaurant_history",
        "orders_enriched_as_of",
        "restaurant_duplicate_groups",
        "csv_line_quarantine",
        "orders_validation",
        "double_submitted_orders",
        "daily_gmv_rank",
        "restaurant_gmv_concentration",
        "stream_order_state",
    ],
)
def test_large_data_code_paths_match_reference_sql(
    spark, awkward_dir, no_broadcast, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(asof, "LONGEST_JOINED_LOG", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_sql_definition(name), awkward_dir
    )
