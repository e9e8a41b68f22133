"""Tests for the outputs and failure conditions of the data quality jobs."""

import logging
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.errors import MissingColumnsError, ReconciliationError
from dishlake.plans.gold import compute_restaurant_metrics
from dishlake.plans.silver import enrich_orders
from dishlake.quality import quarantine
from dishlake.quality.anomalies import detect_city_volume_anomalies
from dishlake.quality.cities import clean_cities
from dishlake.quality.profiles import profile_columns
from dishlake.quality.reconciliation import reconcile_layers
from dishlake.sources.csv_files import CsvFiles
from dishlake.sources.scratch import materialize
from tests.datasets import make_csv_lines
from tests.support import assert_same_rows, at, make_df, rows_moved, collect_rows


def test_malformed_lines_are_quarantined_with_first_matching_reason(spark, tmp_path):
    # These malformed lines are synthetic test data.
    header = "distance_m,order_id,note"
    malformed_lines = [
        header,
        '1,2,"open',
        '1,x"',
        "1,2",
        "1,2,3,4",
        "far,two,x",
        "far,2,x",
    ]
    lines_df = make_df(
        spark,
        schemas.CSV_LINES,
        make_csv_lines({"f": [header, *malformed_lines, " ", ',007,"a,b"']}),
    )
    result = quarantine.load_with_quarantine(lines_df, str(tmp_path))

    assert_same_rows(
        result.quarantined.select("line_no", "reason", "bad_column"),
        [
            (2, "repeated_header", None),
            (3, "bad_quoting", None),
            (4, "bad_quoting", None),
            (5, "too_few_cells", None),
            (6, "too_many_cells", None),
            (7, "bad_value", "order_id"),
            (8, "bad_value", "distance_m"),
        ],
    )
    accepted_df = spark.read.parquet(str(tmp_path / "outcome=accepted"))
    assert collect_rows(
        accepted_df.select("line_no", "order_id", "distance_m", "note")
    ) == [(10, 7, None, "a,b")]

    incomplete_result = quarantine.ValidationResult(
        result.accepted, result.quarantined.filter("line_no > 2")
    )
    with pytest.raises(ReconciliationError, match="'missing': 1"):
        quarantine.check_record_counts(CsvFiles.from_lines(lines_df), incomplete_result)


def test_validation_preserves_all_orders_and_logs_rule_counts(
    tmp_path, awkward, caplog
):
    with caplog.at_level(logging.INFO, "dishlake"):
        result = quarantine.validate_orders(
            awkward.orders, awkward.restaurants, str(tmp_path)
        )
    assert_same_rows(
        result.accepted.union(result.quarantined.drop("reasons")), awkward.orders
    )
    assert (
        f"'missing_id': {awkward.orders.filter('order_id IS NULL').count()},"
        in caplog.text
    )


def test_validation_fails_fast_on_missing_required_column(tmp_path, awkward):
    with pytest.raises(MissingColumnsError, match="order_value"):
        quarantine.validate_orders(
            awkward.orders.drop("order_value"), awkward.restaurants, str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


def test_reconciliation_fails_when_layer_is_missing_rows(awkward):
    silver_df = enrich_orders(awkward.orders, awkward.restaurants)
    gold_df = compute_restaurant_metrics(silver_df)
    row_filter = ~F.col("restaurant_id").eqNullSafe(2)
    for layers in [
        (silver_df.filter(row_filter), gold_df.filter(row_filter)),
        (silver_df, gold_df.filter(row_filter)),
    ]:
        with pytest.raises(ReconciliationError, match="do not add up"):
            reconcile_layers(awkward.orders, awkward.restaurants, *layers)


def test_clean_cities_normalizes_city_names(spark, tmp_path):
    cities = ["São Luz", "São Luz", " SA\u0303O  LUZ", "Sao Luz", "São\tLuz", " ", None]
    _, cleaned_df = clean_cities(
        make_df(spark, {"city": "string"}, zip(cities)), str(tmp_path)
    )
    assert_same_rows(cleaned_df, list(zip(["São Luz"] * 3 + cities[3:])))


def test_profiling_handles_nulls_duplicates_and_near_equal_values(spark):
    first_drop = date(2026, 3, 2)
    second_drop = date(2026, 3, 3)
    noon = at("2026-03-02 12:00")
    orders = [
        *[{"drop_date": first_drop, "order_id": 1, "city": "", "order_ts": noon}] * 2,
        {
            "drop_date": first_drop,
            "order_id": 1,
            "city": " ",
            "order_ts": noon + timedelta(microseconds=1),
        },
        {"drop_date": first_drop},
        {"drop_date": second_drop},
    ]
    columns = ["order_id", "city", "order_ts"]
    assert_same_rows(
        profile_columns(make_df(spark, schemas.ORDERS_WITH_DROP_DATE, orders), columns),
        [
            (first_drop, "order_id", 4, 1, 1, 3, 0.25),
            (first_drop, "city", 4, 1, 2, 2, 0.25),
            (first_drop, "order_ts", 4, 1, 2, 2, 0.25),
            *((second_drop, name, 1, 1, 0, 0, 1.0) for name in columns),
        ],
    )


def test_profiling_task_memory_does_not_scale_with_column_count(spark):
    columns = {name: F.col("id") + offset for offset, name in enumerate("abcdef")}
    base_df = spark.range(0, 200_000, 1, 1).withColumn(
        "drop_date", F.lit(date(2026, 3, 2))
    )
    orders = materialize(base_df.withColumns(columns))

    def measure_scan_memory(column_names):
        with rows_moved(spark) as metrics:
            profile_columns(orders, column_names).collect()
        return metrics["scan_memory"]

    assert measure_scan_memory(columns) < 1.5 * measure_scan_memory(["a"])


def test_volume_anomaly_classification_at_threshold_boundaries(spark):
    weekly_counts = {
        "surge": [4, 6, 0, 99, 10],
        "collapse": [10, 10, 10, 10, 5],
        "silent": [5, 5, 5, 5, 0],
        "normal": [10, 10, 10, 10, 19],
        "small": [4, 5, 0, 9, 50],
    }
    orders = [
        {
            "city": city,
            "status": "DELIVERED",
            "order_ts": at("2026-02-02") + timedelta(weeks=week),
        }
        for city, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    classified_df = detect_city_volume_anomalies(make_df(spark, schemas.ORDERS, orders))
    assert dict(collect_rows(classified_df.select("city", "verdict"))) == {
        "surge": "surge",
        "collapse": "collapse",
        "silent": "collapse",
        "normal": "normal",
        "small": "too_small",
    }
