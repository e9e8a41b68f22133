"""Check every query that can be expressed in SQL against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from dishlake.definitions import get_sql_definition, has_sql_definition
from dishlake.registry import discover_queries
from tests.datasets import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(spark, name, sample_dirs, awkward_dir, empty_dir):
    def check(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_sql_definition(name), data_dir
        )

    # Scheduling overhead dominates on tables this small, so run the checks concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check, [*sample_dirs, awkward_dir, empty_dir]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_query_without_sql_definition_is_empty_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "name", ["gold_external_table", "gold_days_backfill", "stream_late_incidents"]
)
def test_query_handles_extreme_sentinel_dates(spark, tmp_path, name):
    orders = generate_edge_case_tables()["food_orders"]
    for order, timestamp in zip(
        orders, [datetime(1, 1, 2), datetime(9999, 12, 31)] * 30
    ):
        order.update(order_ts=timestamp, delivered_ts=timestamp)
    data_dir = write_tables(tmp_path, food_orders=orders)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_sql_definition(name), data_dir
    )
