"""Tests that maintenance jobs rewrite only affected partitions, are idempotent and recover from failures."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.errors import ReconciliationError
from dishlake.maintenance import cleaned_run, corrections, drops, queries
from dishlake.maintenance.backfill import backfill_days, backfill_from_silver
from dishlake.maintenance.cleaned_run import CleanedRun
from dishlake.maintenance.compaction import compact
from dishlake.maintenance.dedup import deduplicate
from dishlake.maintenance.star_export import (
    check_referential_integrity,
    export_star_schema,
)
from dishlake.plans.bronze import Columns
from dishlake.plans.full_run import rebuild_layers
from dishlake.plans.gold import Rules, compute_metrics_from_orders
from dishlake.plans.ledger import collect_drop_dates
from dishlake.plans.silver import enrich_orders, unpivot_undeclared_columns
from dishlake.sources.journal import Journal
from dishlake.sources.partitioned import PartitionedTable
from tests.support import (
    assert_same_rows,
    at,
    list_relative_data_files,
    make_df,
    collect_rows,
    run_sql,
    stopped_at,
    write_files,
)

LAST_DROP = date(2026, 3, 9)


@pytest.fixture
def silver(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "silver"))


@pytest.fixture
def gold(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "gold"))


def get_changed_partitions(files_before, files_after):
    return {path.split("/")[0] for path in files_before ^ files_after}


@pytest.mark.parametrize("stop", [(drops, "refresh_days"), (Journal, "record")])
def test_interrupted_drop_load_completes_on_restart(awkward, silver, gold, stop):
    orders = awkward.orders
    restaurants = awkward.restaurants
    loader = drops.DropLoader(silver, gold)
    loader.load_history(orders.filter(F.col("drop_date") < LAST_DROP), restaurants)
    files_before = list_relative_data_files(gold.path)

    with stopped_at(*stop):
        loader.load(orders, restaurants, [LAST_DROP])
    assert LAST_DROP not in loader.ledger.loaded()
    assert loader.load(orders, restaurants, collect_drop_dates(orders)) == [LAST_DROP]
    assert loader.load(orders, restaurants, [LAST_DROP]) == []

    assert_same_rows(silver.read(), enrich_orders(orders, restaurants))
    assert_same_rows(gold.read(), compute_metrics_from_orders(orders, restaurants))
    affected_days = silver.partitions_of(
        silver.read().filter(F.col("drop_date") == LAST_DROP)
    )
    assert get_changed_partitions(
        files_before, list_relative_data_files(gold.path)
    ) == {f"dt={day}" for day in affected_days}
    assert len(affected_days) < len(gold.partitions())


def test_missing_silver_path_fails_without_deleting_gold_partitions(
    awkward, silver, gold
):
    gold.overwrite(compute_metrics_from_orders(awkward.orders, awkward.restaurants))
    files_before = list_relative_data_files(gold.path)
    with pytest.raises(FileNotFoundError):
        drops.DropLoader(silver, gold).load(
            awkward.orders, awkward.restaurants, [LAST_DROP]
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        corrections.merge_corrections(
            awkward.corrections, awkward.restaurants, silver, gold
        )
    assert list_relative_data_files(gold.path) == files_before


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(awkward, gold):
    gold.overwrite(compute_metrics_from_orders(awkward.orders, awkward.restaurants))
    files_before = list_relative_data_files(gold.path)
    results = []
    for _ in range(2):
        date_range = date(2026, 3, 7), date(2026, 3, 8)
        backfill_days(
            awkward.orders,
            awkward.restaurants,
            gold,
            *date_range,
            Rules(late_after_mins=1),
        )
        results.append(collect_rows(gold.read()))
    assert_same_rows(*results)
    assert get_changed_partitions(
        files_before, list_relative_data_files(gold.path)
    ) == {"dt=2026-03-07", "dt=2026-03-08"}


@pytest.mark.parametrize(
    "stop",
    [
        (PartitionedTable, "_swap_in"),
        (Journal, "finish"),
        (corrections, "refresh_days"),
    ],
)
def test_corrections_move_orders_and_drop_empty_partitions_after_restart(
    spark, silver, gold, stop
):
    def make_order(order_id, day, **overrides):
        return {
            "order_id": order_id,
            "status": "DELIVERED",
            "order_ts": at(f"2026-03-0{day}"),
            **overrides,
        }

    correction_fields = {"correction_id": 1, "corrected_ts": at("2026-03-09")}
    corrections_df = make_df(
        spark,
        schemas.ORDER_CORRECTIONS,
        [
            make_order(1, 5, op="UPSERT", **correction_fields),
            {"order_id": 2, "op": "DELETE", **correction_fields},
        ],
    )
    restaurants = make_df(spark, schemas.RESTAURANTS, [])
    orders = make_df(
        spark, schemas.ORDERS_WITH_DROP_DATE, [make_order(n, n) for n in (1, 2, 3)]
    )
    rebuild_layers(orders, restaurants, silver, gold)
    files_before = list_relative_data_files(silver.path)

    with stopped_at(*stop):
        corrections.merge_corrections(corrections_df, restaurants, silver, gold)
    corrections.merge_corrections(corrections_df, restaurants, silver, gold)

    assert_same_rows(
        silver.read().select("order_id", "corrected"), [(1, True), (3, None)]
    )
    assert silver.partitions() == gold.partitions() == ["2026-03-03", "2026-03-05"]
    assert "dt=2026-03-03" not in get_changed_partitions(
        files_before, list_relative_data_files(silver.path)
    )


def make_delivered_order(order_id, order_value=10, **overrides):
    """Build an order record that was delivered in 40 minutes and is not flagged late."""
    timestamps = {
        "order_ts": at("2026-03-02 12:00"),
        "delivered_ts": at("2026-03-02 12:40"),
    }
    fields = {
        "restaurant_id": 1,
        "status": "DELIVERED",
        "order_value": Decimal(order_value),
        "late_delivery": 0,
    }
    return {
        "order_id": order_id,
        "drop_date": date(2026, 3, 2),
        **timestamps,
        **fields,
        **overrides,
    }


def make_correction(order, op, day):
    return {
        **order,
        "op": op,
        "correction_id": day,
        "corrected_ts": at(f"2026-03-0{day}"),
    }


def test_late_arriving_data_does_not_revert_newer_corrections_or_backfill(
    spark, silver, gold
):
    restaurants = make_df(spark, schemas.RESTAURANTS, [])
    day = date(2026, 3, 2)
    loader = drops.DropLoader(silver, gold)
    loader.load_history(
        make_df(
            spark,
            schemas.ORDERS_WITH_DROP_DATE,
            [make_delivered_order(1), make_delivered_order(2), make_delivered_order(3)],
        ),
        restaurants,
    )
    backfill_from_silver(silver, gold, day, day, Rules(late_after_mins=30))

    newer_batch = [
        make_correction(make_delivered_order(1), "DELETE", 8),
        make_correction(make_delivered_order(2, 20), "UPSERT", 8),
    ]
    older_batch = [
        make_correction(make_delivered_order(order_id, 5), "UPSERT", 4)
        for order_id in (1, 2, 3)
    ]
    for batch in (newer_batch, older_batch):
        corrections.merge_corrections(
            make_df(spark, schemas.ORDER_CORRECTIONS, batch), restaurants, silver, gold
        )
    late_arriving_orders = [
        make_delivered_order(order_id, drop_date=LAST_DROP) for order_id in (1, 4)
    ]
    loader.load(
        make_df(spark, schemas.ORDERS_WITH_DROP_DATE, late_arriving_orders),
        restaurants,
        [LAST_DROP],
    )

    assert_same_rows(
        silver.read().select("order_id", "order_value"), [(2, 20), (3, 5), (4, 10)]
    )
    assert collect_rows(gold.read().select("gmv", "late_count")) == [(35, 3)]


def test_additional_drop_files_load_exactly_once_and_evolve_silver_schema(
    spark, tmp_path, silver, gold
):
    loader = drops.DropLoader(silver, gold)
    restaurants = make_df(spark, schemas.RESTAURANTS, [])

    def write_and_load(files):
        new_files = loader.new_files(write_files(tmp_path / "in", files))
        return loader.load_files(new_files, restaurants, Columns.ALL)

    assert write_and_load(
        {"dt=2-3-2026/a.csv": "order_id,order_ts\n1,2026-03-02 12:00:00"}
    ) == (1, 1, [])
    files_before = list_relative_data_files(silver.path)
    with stopped_at(drops, "refresh_days"):
        write_and_load({"dt=2-3-2026/b [2].csv": "order_id\n2\n"})
    # The first file is modified only to verify that it is never read again.
    next_batch = {
        "dt=2-3-2026/a.csv": "order_id,unread\n9,9",
        "dt=2-3-2026/c.csv": "order_id,tip,Tip,dt\n3,a,b,c",
    }
    assert write_and_load(next_batch) == (2, 2, ["Tip", "dt", "tip"])
    assert write_and_load({}) == (0, 0, [])

    unpivoted_df = unpivot_undeclared_columns(silver).select(
        "order_id", "extra_column", "extra_value"
    )
    extra_column_rows = [(3, "tip", "a"), (3, "Tip", "b"), (3, "dt", "c")]
    assert_same_rows(
        unpivoted_df, [(1, None, None), (2, None, None), *extra_column_rows]
    )
    assert files_before < list_relative_data_files(silver.path)


def test_cleaned_run_produces_expected_output_after_restart(
    spark, tmp_path, silver, gold
):
    orders = [
        make_delivered_order(1, 5, city="Goa"),
        make_delivered_order(1, 6, city="Goa"),
        make_delivered_order(2, city="Goa"),
        make_delivered_order(3, city=" GOA"),
    ]
    orders += [
        make_delivered_order(None),
        make_delivered_order(4, -1),
        make_delivered_order(5, restaurant_id=9),
        make_delivered_order(6, restaurant_id=2, city=" "),
        make_delivered_order(7),
    ]
    correction_rows = [
        make_correction(make_delivered_order(7), "DELETE", 4),
        make_correction(make_delivered_order(8, city="goa"), "UPSERT", 5),
    ]
    tables = (
        make_df(spark, schemas.ORDERS_WITH_DROP_DATE, orders),
        make_df(spark, schemas.ORDER_CORRECTIONS, correction_rows),
        make_df(spark, schemas.RESTAURANTS, [(1, "Spice Hut"), (1, "Spice Hut")]),
        make_df(
            spark,
            schemas.RESTAURANT_CHANGES,
            [(1, at("2026-03-05"), "UPSERT", 2, "Opens Later")],
        ),
    )
    job = CleanedRun(silver, gold, str(tmp_path / "quarantine"))
    with stopped_at(cleaned_run, "build_gold"):
        job.run(*tables)
    result = job.run(*tables)

    assert result.row_counts == {"orders": 9, "quarantine": 3, "silver": 5, "gold": 2}
    sales_df = result.gold.select("restaurant_name", "city", "gmv")
    assert_same_rows(sales_df, [("Spice Hut", "Goa", 36), (None, None, 10)])
    reasons_df = spark.read.parquet(job.quarantine).select("order_id", "reasons")
    assert_same_rows(
        reasons_df, [(None, "missing_id"), (4, "bad_value"), (5, "unknown_restaurant")]
    )


@pytest.mark.parametrize(
    ("orders", "log", "counts"),
    [
        (
            [make_delivered_order(None)] * 8
            + [
                make_delivered_order(None, 3),
                make_delivered_order(0),
                make_delivered_order(0),
            ],
            [make_correction(make_delivered_order(None), "DELETE", 4)],
            (11, 9, 1),
        ),
        ([make_delivered_order(None), make_delivered_order(None)], [], (2, 2, 0)),
        (
            [make_delivered_order(1), make_delivered_order(1)],
            [make_correction(make_delivered_order(1), "DELETE", 4)],
            (2, 0, 0),
        ),
        ([], [make_correction(make_delivered_order(1), "UPSERT", 4)], (0, 0, 1)),
    ],
    ids=["copies without an id", "no id at all", "all deleted", "only corrections"],
)
def test_cleaned_run_reports_row_counts_for_edge_cases(
    spark, tmp_path, no_broadcast, silver, gold, orders, log, counts
):
    job = CleanedRun(silver, gold, str(tmp_path / "quarantine"))
    orders_df = make_df(spark, schemas.ORDERS_WITH_DROP_DATE, orders)
    result = job.run(
        orders_df,
        make_df(spark, schemas.ORDER_CORRECTIONS, log),
        make_df(spark, schemas.RESTAURANTS, [(1, "Spice Hut")]),
        make_df(spark, schemas.RESTAURANT_CHANGES, []),
    )
    assert (
        tuple(result.row_counts[layer] for layer in ("orders", "quarantine", "silver"))
        == counts
    )
    null_id_df = orders_df.filter("order_id IS NULL").withColumn(
        "reasons", F.lit("missing_id")
    )
    assert_same_rows(spark.read.parquet(job.quarantine), null_id_df)


def test_dedup_accounts_for_every_row(spark, tmp_path, awkward, silver):
    deduplicate(awkward.orders, silver, str(tmp_path / "aside"))
    quarantined_df = spark.read.parquet(str(tmp_path / "aside"))
    assert_same_rows(quarantined_df, awkward.orders.filter("order_id IS NULL"))
    assert (
        silver.read().agg(F.sum("versions")).first()[0] + quarantined_df.count()
        == awkward.orders.count()
    )


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir
):
    expected = run_sql(
        """SELECT order_ts::DATE, count(*), sum(order_value)::DOUBLE, count(DISTINCT drop_date), 1
           FROM food_orders LEFT JOIN restaurants USING (restaurant_id) GROUP BY 1""",
        awkward_dir,
    )
    assert_same_rows(queries.silver_compaction(spark, awkward_dir), expected)


@pytest.fixture
def fragmented(spark, silver):
    """Return a silver table with a large twelve-file partition and a small single-file partition."""
    partition_date = F.when(F.col("id") > 0, date(2026, 3, 2)).otherwise(
        date(2026, 3, 1)
    )
    silver.append(
        spark.range(0, 60_000, 1, 12).withColumn("dt", partition_date),
        arrange=lambda df: df,
    )
    return silver


def test_compaction_splits_large_partition_by_size_and_skips_compact_partitions(
    fragmented,
):
    max_partition_bytes = fragmented.layout().agg(F.max("bytes")).first()[0]
    assert compact(fragmented, target_bytes=max_partition_bytes // 3 + 1) == [
        "2026-03-02"
    ]
    assert_same_rows(
        fragmented.layout().select("row_count", "files"), [(1, 1), (59_999, 3)]
    )


@pytest.mark.parametrize("stop", [(PartitionedTable, "_swap_in"), (Journal, "finish")])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(fragmented, stop):
    with stopped_at(*stop):
        compact(fragmented)
    compact(fragmented)
    assert_same_rows(
        fragmented.layout().select("row_count", "files"), [(1, 1), (59_999, 1)]
    )


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented):
    files_before = list_relative_data_files(fragmented.path)
    mismatched_layout_df = fragmented.layout().withColumn(
        "row_count", F.col("row_count") + 1
    )
    with patch.object(PartitionedTable, "layout", return_value=mismatched_layout_df):
        with pytest.raises(ReconciliationError, match="2026-03-02"):
            compact(fragmented)
    fragmented.recover()
    assert list_relative_data_files(fragmented.path) == files_before


def test_star_export_assigns_surrogate_keys_and_detects_orphaned_facts(spark, tmp_path):
    restaurants = make_df(
        spark, schemas.RESTAURANTS, [(30, "c"), (10, None), (10, "a"), (None, "x")]
    )
    base_order = {"status": "DELIVERED", "order_value": Decimal(5)}
    orders = make_df(
        spark,
        schemas.ORDERS,
        [{"restaurant_id": n, **base_order} for n in (10, 20, None)],
    )
    dimension_df, facts_df = export_star_schema(orders, restaurants, str(tmp_path))

    assert_same_rows(
        dimension_df.drop("cuisine"), [(0, None, None), (1, 10, "a"), (2, 30, "c")]
    )
    assert_same_rows(
        facts_df.select("restaurant_key", "orders_delivered"), [(0, 2), (1, 1)]
    )
    with pytest.raises(ReconciliationError, match="1 restaurant keys"):
        check_referential_integrity(facts_df, dimension_df.filter("restaurant_key > 0"))
