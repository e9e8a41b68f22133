"""CLI tests for the table lifecycle: full and incremental loads, corrections, backfill, compaction, reports."""

import re
from datetime import date
from pathlib import Path

import pytest

from dishlake import schemas
from dishlake.cli import main
from dishlake.registry import discover_queries
from tests.support import (
    assert_same_rows,
    at,
    list_relative_data_files,
    make_df,
    collect_rows,
    write_files,
)

HEADER = "order_id,restaurant_id,city,status,order_ts,delivered_ts,order_value,late_delivery\n"
MON, TUE = date(2026, 3, 2), date(2026, 3, 3)


def make_order_line(order_id, day):
    return f"{order_id},1,Pune,DELIVERED,{day} 12:00:00,{day} 12:40:00,10,0\n"


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that points each location option at a temp directory of the same name."""
    write_files(
        tmp_path,
        {
            "orders/dt=2-3-2026/a.csv": HEADER
            + make_order_line(1, MON)
            + make_order_line(2, MON),
            "restaurants/list.csv": "restaurant_id,name,cuisine\n1,Spice Hut,Curry\n",
        },
    )

    def run(args, locations):
        main(
            [
                *args.split(),
                *(f"--{name}={tmp_path / name}" for name in locations.split()),
            ]
        )

    return run


def test_table_lifecycle_end_to_end(spark, tmp_path, command, capsys):
    def read_gold():
        return spark.read.parquet(str(tmp_path / "gold")).select(
            "dt", "orders_delivered", "late_count"
        )

    command("run", "orders restaurants silver gold")
    assert_same_rows(read_gold(), [(MON, 2, 0)])

    write_files(
        tmp_path,
        {
            "orders/dt=3-3-2026/a.csv": HEADER
            + make_order_line(3, MON)
            + make_order_line(4, TUE)
        },
    )
    command("load-drops", "orders restaurants silver gold")
    assert_same_rows(read_gold(), [(MON, 3, 0), (TUE, 1, 0)])

    command(f"compact --table={tmp_path / 'silver'}", "")
    assert len(list_relative_data_files(tmp_path / "silver")) == 2

    corrections = make_df(
        spark, schemas.ORDER_CORRECTIONS, [(1, at("2026-03-04"), "DELETE", 2)]
    )
    corrections.write.parquet(str(tmp_path / "corrections"))
    command("merge-corrections", "corrections restaurants silver gold")
    command("load-drops", "orders restaurants silver gold")
    command(f"backfill --first={TUE} --last={TUE} --late-after-mins=30", "silver gold")
    assert_same_rows(read_gold(), [(MON, 2, 0), (TUE, 1, 1)])

    command("publish --database=kitchen", "gold")
    published = spark.sql(
        "SELECT name, sum(gmv) FROM kitchen.daily_restaurant_metrics GROUP BY name"
    )
    command("refresh-reports", "gold output")
    saved_report = spark.read.parquet(str(tmp_path / "output/top_restaurants"))
    assert collect_rows(published) == collect_rows(saved_report) == [("Spice Hut", 30)]

    capsys.readouterr()
    command("report gmv_by_city", "gold")
    assert "|Pune|30.00" in capsys.readouterr().out
    main(
        [
            "sql",
            f"--gold={tmp_path / 'gold'}",
            "SELECT max(name) FROM daily_restaurant_metrics",
        ]
    )
    assert "|Spice Hut" in capsys.readouterr().out


def test_stream_and_quarantine_commands(spark, tmp_path, command, capsys):
    command(f"stream silver --inbox={tmp_path / 'orders'}", "restaurants folder")
    assert spark.read.parquet(str(tmp_path / "folder/silver")).count() == 2

    # This truncated line is synthetic test data.
    write_files(tmp_path, {"orders/b.csv": HEADER + "5,1\n"})
    command("quarantine", "orders output")
    assert "too_few_cells" in capsys.readouterr().out


def test_load_drops_rejects_file_outside_drop_directory(tmp_path, command):
    write_files(tmp_path, {"orders/loose.csv": HEADER + make_order_line(5, MON)})
    with pytest.raises(ValueError, match="loose.csv belongs to no drop"):
        command("load-drops", "orders restaurants silver gold")


def test_registered_queries_can_be_listed_and_saved(
    spark, tmp_path, command, small_dir, capsys
):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    command(f"query layer_row_counts --data-dir={small_dir}", "save")
    assert spark.read.parquet(str(tmp_path / "save")).count() == 4


def test_all_registered_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        discover_queries()
    )


def test_stream_enrichment_requires_restaurants_option(command):
    with pytest.raises(SystemExit):
        command("stream gold", "inbox folder")
