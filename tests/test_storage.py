"""Tests for partitioned tables, catalog registration and scratch storage, including crash recovery."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from dishlake.plans.gold import compute_metrics_from_orders
from dishlake.plans.publish import PublishedGold
from dishlake.sources import files, scratch
from dishlake.sources.journal import Journal
from dishlake.sources.partitioned import NULL_PARTITION, PartitionedTable
from tests.support import (
    assert_same_rows,
    list_relative_data_files,
    make_df,
    rows_moved,
    collect_rows,
    stopped_at,
)

MON, TUE, WED = (date(2026, 3, day) for day in (2, 3, 4))
ROWS = [(1, MON), (2, TUE), (3, None)]


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, {"n": "bigint", "dt": "date"}, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path / "a table"))
    assert table.overwrite(rows(ROWS)) == (3, {str(MON), str(TUE), NULL_PARTITION})
    return table


def plus_ten(stored):
    return stored.withColumn("n", F.col("n") + 10)


def test_overwrite_removes_stale_partition_directories(table, rows):
    table.overwrite(rows([(4, WED)]))
    assert [path.name for path in Path(table.path).glob("dt=*")] == ["dt=2026-03-04"]


def test_overwrite_rejects_directory_with_unrelated_data(spark, tmp_path, table, rows):
    with pytest.raises(FileExistsError, match="a table"):
        PartitionedTable(spark, str(tmp_path)).overwrite(rows(ROWS))
    with pytest.raises(FileExistsError, match="dt="):
        scratch.store(rows(ROWS), table.path)
    assert_same_rows(table.read(), ROWS)


def test_empty_table_preserves_schema(table, rows):
    assert table.overwrite(rows([])).rows == 0
    assert table.read().dtypes == [("n", "bigint"), ("dt", "date")]


def test_externally_written_table_supports_read_and_schema_evolution(
    spark, tmp_path, rows
):
    rows(ROWS).write.partitionBy("dt").parquet(str(tmp_path / "t"))
    table = PartitionedTable(spark, str(tmp_path / "t"))
    table.append(rows([(4, MON)]).withColumn("note", F.lit("new")))
    assert_same_rows(table.read([MON]), [(1, MON, None), (4, MON, "new")])


def test_type_mismatch_is_rejected_before_writing(table, rows):
    with pytest.raises(TypeError, match="n is bigint"):
        table.append(rows(ROWS).withColumn("n", F.lit("text")))
    with pytest.raises(TypeError, match="n is bigint"):
        table.rewrite([str(MON)], lambda stored: stored.withColumn("n", F.lit("text")))
    table.recover()
    assert_same_rows(table.read(), ROWS)


def test_read_scans_only_requested_partitions(table):
    selected_df = table.read([MON, WED, NULL_PARTITION])
    assert_same_rows(selected_df, [(1, MON), (3, None)])
    assert len(selected_df.inputFiles()) == 2


def test_replace_clears_specified_partitions_and_preserves_others(table, rows):
    tuesday_files = {
        name for name in list_relative_data_files(table.path) if str(TUE) in name
    }
    table.replace([MON, NULL_PARTITION], rows([(4, WED)]))
    assert_same_rows(table.read(), [(2, TUE), (4, WED)])
    assert table.partitions() == [str(TUE), str(WED)]
    assert tuesday_files < list_relative_data_files(table.path)


def test_named_rewrite_is_idempotent_and_cleans_up_staging(table):
    for _ in range(2):
        table.rewrite([str(MON)], plus_ten, step="raise")
    assert_same_rows(table.read(), [(11, MON), (2, TUE), (3, None)])
    assert not any(Path(table.path, "_meta/staged").iterdir())


@pytest.mark.parametrize(
    "stop", [(Journal, "begin"), (PartitionedTable, "_swap_in"), (Journal, "finish")]
)
def test_interrupted_rewrite_applies_exactly_once_on_retry(table, stop):
    with stopped_at(*stop):
        table.rewrite([str(MON)], plus_ten, step="raise")
    table.rewrite([str(MON)], plus_ten, step="raise")
    assert_same_rows(table.read(), [(11, MON), (2, TUE), (3, None)])


def test_recovery_restores_partition_lost_during_commit(table):
    with stopped_at(PartitionedTable, "_swap_in"):
        table.rewrite([str(MON), str(TUE)], plus_ten)
    shutil.rmtree(table.folder(str(MON)))
    table.recover()
    assert_same_rows(table.read(), [(11, MON), (12, TUE), (3, None)])


def test_rewrite_writes_each_row_once_and_verifies_final_files(spark, table):
    verified_files = []
    with rows_moved(spark) as row_counts:
        table.rewrite(
            [str(MON), str(TUE)],
            plus_ten,
            verify=lambda df: verified_files.extend(df.inputFiles()),
        )
    assert row_counts["written"] == 2
    committed_files = table.read([MON, TUE]).inputFiles()
    assert {Path(path).name for path in verified_files} == {
        Path(path).name for path in committed_files
    }


def test_recovery_completes_partially_moved_partition(table, rows, monkeypatch):
    original_move, attempted_files = files.move, []

    def fail_on_second_data_file(spark, source, target):
        if source.endswith(".parquet"):
            attempted_files.append(source)
            assert len(attempted_files) == 1, "stopped by the test"
        original_move(spark, source, target)

    new_rows = [(n, MON) for n in range(20)]
    with monkeypatch.context() as patched, pytest.raises(
        AssertionError, match="stopped by the test"
    ):
        patched.setattr(files, "move", fail_on_second_data_file)
        table.rewrite(
            [str(MON)], lambda _: rows(new_rows), arrange=lambda df: df.repartition(3)
        )
    table.recover()
    assert_same_rows(table.read(), new_rows + ROWS[1:])


def test_append_once_completes_partial_append(table, rows):
    table.append(rows([(7, MON)]))
    for _ in range(2):
        table.append_once(rows([(7, MON), (7, MON), (7, WED)]), "n", [7])
    assert_same_rows(table.read(), [*ROWS, (7, MON), (7, MON), (7, WED)])


def test_orphaned_task_files_are_not_committed(table, rows):
    orphaned_dir = Path(
        table.path, "_temporary/0/task_202603020000_0001_m_000000", f"dt={WED}"
    )
    shutil.copytree(table.folder(str(MON)), orphaned_dir)
    table.append(rows([(4, TUE)]))
    assert_same_rows(table.read(), [*ROWS, (4, TUE)])


def test_published_gold_tracks_partition_directories(spark, tmp_path, awkward):
    gold = PartitionedTable(spark, str(tmp_path / "chef's gold"))
    metrics_df = compute_metrics_from_orders(awkward.orders, awkward.restaurants)
    gold.overwrite(metrics_df.filter(F.col("dt") == MON))
    files_before = list_relative_data_files(gold.path)
    for _ in range(2):
        published = PublishedGold(gold, "sales").declare()
    assert list_relative_data_files(gold.path) == files_before
    assert spark.catalog.getTable(published.external_table).tableType == "EXTERNAL"

    dates_query = (
        "SELECT DISTINCT dt FROM sales.daily_restaurant_metrics WHERE name IS NOT NULL"
    )
    gold.append(metrics_df.filter(F.col("dt").isNull()))
    assert collect_rows(spark.sql(dates_query)) == [(MON,)]
    gold.replace([MON], metrics_df.limit(0))
    published.discover_days()
    assert collect_rows(spark.sql(dates_query)) == [(None,)]

    with pytest.raises(ValueError, match="already exists"):
        PublishedGold(
            PartitionedTable(spark, str(tmp_path / "other")), "sales"
        ).declare()
    gold.overwrite(metrics_df.withColumn("gmv", F.col("gmv").cast("double")))
    with pytest.raises(ValueError, match="files do not have.*gmv"):
        published.declare()


def test_publish_rejects_conflicting_view(spark, tmp_path, awkward):
    gold = PartitionedTable(spark, str(tmp_path / "gold"))
    gold.overwrite(
        compute_metrics_from_orders(awkward.orders.limit(1), awkward.restaurants)
    )
    spark.sql("CREATE DATABASE stale")
    spark.sql("CREATE VIEW stale.daily_restaurant_metrics AS SELECT 1 AS gmv")
    with pytest.raises(ValueError, match="is not the view"):
        PublishedGold(gold, "stale").declare()


def test_scratch_tables_use_configured_checkpoint_dir(spark, rows):
    root = spark.conf.get("spark.checkpoint.dir")
    assert all(root in path for path in scratch.materialize(rows(ROWS)).inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark, rows):
    outer_df = scratch.materialize(rows(ROWS))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(outer_df).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert_same_rows(outer_df, ROWS)


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(mock_spark)
