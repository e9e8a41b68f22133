"""Tests for CSV ingestion. All malformed lines and cells in this module are synthetic test data."""

import csv
import gzip
import io
import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.cells import is_well_quoted, split_cells
from dishlake.plans import bronze, queries
from dishlake.session import default_settings
from dishlake.sources.csv_files import CsvFiles
from dishlake.sources.csv_types import infer_schema, infer_types_by_file
from dishlake.sources.line_archive import (
    archive_lines,
    restore_files,
    with_archived_paths,
)
from tests.datasets import make_csv_lines
from tests.support import (
    assert_same_rows,
    make_df,
    rows_moved,
    collect_rows,
    write_files,
)

TWO_COLUMN_SCHEMA = {"a": "bigint", "b": "string"}


@pytest.fixture
def tiny_splits(spark):
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        yield


def test_file_and_archive_readers_round_trip_csv_writer_output(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        tuple(
            "".join(rng.choices("a ,\"\\#\t\x00'é😀", k=rng.randrange(5)))
            for _ in range(3)
        )
        for _ in range(3_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([("x", "y", "z"), *rows])
    csv_dir = write_files(tmp_path, {"f.csv": buffer.getvalue()})

    expected = [tuple(cell or None for cell in row) for row in rows]
    for files in (
        CsvFiles.open(spark, csv_dir),
        CsvFiles.from_lines(archive_lines(spark, csv_dir)),
    ):
        assert_same_rows(
            files.typed(dict.fromkeys("xyz", "string")).drop("file_path"), expected
        )
        assert files.records().count() == len(rows)


def test_multi_split_read_preserves_header_and_line_numbers(
    spark, tmp_path, tiny_splits
):
    ab_lines = ["", "a,b", *(f"{n},v{n}" for n in range(400))]
    ba_lines = ["b,a", *(f"v{n},{n}" for n in range(400, 800))]
    csv_dir = write_files(
        tmp_path, {"f.csv": "\n".join(ab_lines), "g.csv": "\n".join(ba_lines)}
    )

    files = CsvFiles.open(spark, csv_dir)
    assert files.records().select(F.spark_partition_id()).distinct().count() > 10
    assert_same_rows(
        files.typed(TWO_COLUMN_SCHEMA).drop("file_path"),
        [(n, f"v{n}") for n in range(800)],
    )
    numbered_lines = archive_lines(spark, csv_dir).select("line_no", "line")
    assert_same_rows(numbered_lines, [*enumerate(ab_lines, 1), *enumerate(ba_lines, 1)])


def test_header_detection_reads_one_line_per_split(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, {f"{n}.csv": "a,b\n" + "1,x\n" * 100 for n in range(30)}
    )
    with rows_moved(spark) as metrics:
        assert CsvFiles.open(spark, csv_dir).typed(TWO_COLUMN_SCHEMA).count() == 3_000
    assert 3_030 <= metrics["read"] <= 3_030 + 30 * 4


def test_header_is_detected_after_blank_splits(spark, tmp_path, tiny_splits):
    csv_dir = write_files(tmp_path, {"f.csv": " \n" * 1_000 + "b,a\nx,1\nb,a"})
    assert_same_rows(
        CsvFiles.open(spark, csv_dir).typed(TWO_COLUMN_SCHEMA).drop("file_path"),
        [(1, "x"), (None, "b")],
    )


def test_schema_inference_preserves_case_variants_and_conflicting_columns(
    spark, tmp_path
):
    files = {"a.csv": "order_id,city\n1,Goa", "b.csv": "Order_ID,City\n2,Pune"}
    files["c.csv"] = "file_path,drop_date\nx,3.5"
    df = bronze.load_orders(
        spark, write_files(tmp_path, files), bronze.Columns.INFERRED
    ).rows
    table = df.toArrow()
    csv_fields = (field for field in df.schema if "header" in field.metadata)
    actual = {
        field.metadata["header"]: table[field.name].drop_null().to_pylist()
        for field in csv_fields
    }
    case_variants = {
        "order_id": [1],
        "Order_ID": [2],
        "city": ["Goa"],
        "City": ["Pune"],
    }
    assert actual == {**case_variants, "file_path": ["x"], "drop_date": [3.5]}
    assert {("order_id", "int"), ("drop_date", "date")} < set(df.dtypes)


def test_file_with_corrupt_header_is_skipped_and_reported(spark, tmp_path):
    files = {
        "good.csv": "order_id,tip\n1,2",
        "bad.csv": ",".join(f"x{n}" for n in range(2_500)) + "\n1",
    }
    orders = bronze.load_orders(
        spark, write_files(tmp_path, files), bronze.Columns.INFERRED
    )
    assert collect_rows(orders.rows.drop("file_path", "drop_date")) == [(1, 2)]
    assert collect_rows(orders.set_aside) == [
        (f"file:{tmp_path}/bad.csv", "too_many_columns")
    ]


def test_reads_bom_crlf_and_gzip_files(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, {"marked.csv": "\ufeffa,b\r\n1,x\r\n", "empty.csv": ""}
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"b,a\ny,2\n"))
    assert_same_rows(
        CsvFiles.open(spark, csv_dir).typed(TWO_COLUMN_SCHEMA).drop("file_path"),
        [(1, "x"), (2, "y")],
    )


def test_malformed_lines_do_not_fail_load(spark, tmp_path):
    lines = [
        "a,b",
        '1,"never closed',
        '2,stray"quote',
        '3,"x"y',
        "4," + "," * 1_000_000,
        "5,\x00",
    ]
    csv_dir = write_files(tmp_path, {"f.csv": "\n".join(lines)})
    assert_same_rows(
        CsvFiles.open(spark, csv_dir).typed(TWO_COLUMN_SCHEMA).select("a"),
        [(n,) for n in range(1, 6)],
    )


def test_wide_header_returns_only_declared_columns(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, {"f.csv": "b,a" + ",junk" * 30_000 + "\nx,1", "g.csv": "junk\n2"}
    )
    files = CsvFiles.open(spark, csv_dir)
    assert_same_rows(
        files.typed(TWO_COLUMN_SCHEMA).drop("file_path"), [(1, "x"), (None, None)]
    )


def test_skips_records_from_files_missed_by_header_scan(spark, tmp_path):
    initial = CsvFiles.open(spark, write_files(tmp_path, {"f.csv": "a,b\n1,x"}))
    updated = CsvFiles.open(spark, write_files(tmp_path, {"g.csv": "a,b\n2,y"}))
    assert_same_rows(
        replace(initial, lines=updated.lines)
        .typed(TWO_COLUMN_SCHEMA)
        .drop("file_path"),
        [(1, "x")],
    )


def test_quote_validation_checks_entire_lines_of_any_length(spark):
    long_line = '"' + 'a""' * 100_000 + '"' + ',"b"' * 50_000
    valid = ['"a,b",""', '""""', ",", long_line]
    invalid = ['a"b', '"a', '"a"b', ' "a"', '"a""', long_line + '"']
    lines = make_df(spark, {"line": "string"}, [(line,) for line in valid + invalid])
    result = lines.select(
        is_well_quoted(F.col("line")), F.size(split_cells(F.col("line")))
    )
    assert collect_rows(result)[:4] == [(True, 2), (True, 1), (True, 2), (True, 50_001)]
    assert not any(is_valid for is_valid, _ in collect_rows(result)[4:])


def test_chunked_restore_of_archived_file_preserves_rows(spark, tmp_path, awkward):
    csv_dir = restore_files(
        awkward.order_lines, str(tmp_path / "csv"), lines_per_piece=10
    )
    restored = CsvFiles.open(spark, csv_dir)
    assert restored.headers.count() > 20
    assert_same_rows(
        with_archived_paths(restored.typed(schemas.ORDERS), awkward.order_lines),
        CsvFiles.from_lines(awkward.order_lines).typed(schemas.ORDERS),
    )


def test_single_incompatible_value_widens_inferred_type(spark):
    timestamp = "2026-01-01T10:00:00.5"
    files = {
        "f": [
            "a,b,c,d,e,f",
            f"007,1,1,{timestamp},{timestamp},",
            f"-1,2147483648,1.5,{timestamp},1",
        ],
        "g": ["a,d", f"9223372036854775808,{timestamp}"],
    }
    csv_files = CsvFiles.from_lines(
        make_df(spark, schemas.CSV_LINES, make_csv_lines(files))
    )
    types = (
        infer_types_by_file(csv_files)
        .orderBy("file_path", "column_no")
        .select("inferred_type")
    )
    assert [dtype for (dtype,) in collect_rows(types)] == [
        *("int", "bigint", "double", "timestamp", "string", "string"),
        *("double", "timestamp"),
    ]
    merged_types = ["double", "bigint", "double", "timestamp_ntz", "string", "string"]
    assert infer_schema(csv_files) == dict(zip("abcdef", merged_types))


def test_drop_date_is_parsed_from_directory_name(spark, tmp_path):
    dir_names = ["dt=2-4-2026", "dt=2026-04-03", "dt=31-2-2026", "loose"]
    write_files(
        tmp_path,
        {f"{name}/f.csv": f"order_id\n{n}" for n, name in enumerate(dir_names)},
    )
    drop_dates = bronze.load_orders(spark, str(tmp_path)).rows.select(
        "order_id", "drop_date"
    )
    assert_same_rows(
        drop_dates, [(0, date(2026, 4, 2)), (1, date(2026, 4, 3)), (2, None), (3, None)]
    )


@pytest.mark.parametrize(
    "inferred, declared, columns",
    [
        (
            queries.csv_orders_scan,
            queries.bronze_orders_load,
            ["city", "status", "note"],
        ),
        (
            queries.csv_restaurants_scan,
            queries.bronze_restaurants_load,
            ["name", "address"],
        ),
    ],
)
def test_inferred_schema_returns_same_rows_with_extra_columns(
    spark, awkward_dir, inferred, declared, columns
):
    df = inferred(spark, awkward_dir)
    assert "channel" in df.columns
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert_same_rows(df.select(*columns), declared(spark, awkward_dir).select(*columns))
