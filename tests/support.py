"""Helpers for building DataFrames and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from dishlake.schemas import to_ddl
from tests.datasets import make_arrow_table


def at(text):
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that rows match, including duplicates. Accepts DataFrames, Arrow tables or lists of tuples."""
    actual, expected = (
        side if isinstance(side, list) else collect_rows(side)
        for side in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's column names, types and rows match the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def list_relative_data_files(base_dir):
    """Return the relative paths of the Parquet data files under ``base_dir``."""
    paths = (path.relative_to(base_dir) for path in Path(base_dir).rglob("*.parquet"))
    return {str(path) for path in paths if not path.parts[0].startswith(("_", "."))}


def write_files(base_dir, contents_by_path):
    """Write text files at the given paths under ``base_dir`` and return the directory path."""
    for name, text in contents_by_path.items():
        path = Path(base_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(base_dir)


@contextmanager
def stopped_at(owner, name):
    """Simulate a job crash on the first call to ``owner.name`` and assert that the block raises."""
    with patch.object(owner, name, side_effect=RuntimeError("stopped by the test")):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def rows_moved(spark):
    """Collect metrics for all Spark stages that run inside the block.

    ``read`` and ``written`` count file input and output rows, and ``shuffled`` counts shuffle read rows.
    ``scan_memory`` is the highest peak execution memory of any scan stage, in bytes summed over its tasks.
    """
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        spark.range(0, 1, 1, 1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    def get_stage_metrics(stage_id):
        try:
            return context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
            return None

    start_stage_id = run_marker_stage()
    metrics = Counter()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        if stage_metrics := get_stage_metrics(stage_id):
            metrics.update(
                read=stage_metrics.inputRecords(), written=stage_metrics.outputRecords()
            )
            metrics.update(shuffled=stage_metrics.shuffleReadRecords())
            if stage_metrics.inputRecords():
                metrics["scan_memory"] = max(
                    metrics["scan_memory"], stage_metrics.peakExecutionMemory()
                )
    # Spark evicts skipped stages first, then the oldest. If the start marker remains, no executed stage was lost.
    assert get_stage_metrics(
        start_stage_id
    ), "the block ran more stages than Spark remembers"


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row):
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
