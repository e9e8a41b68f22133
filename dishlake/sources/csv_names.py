"""Extract CSV header names and map them to safe column names."""

import hashlib
import re
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.sources.csv_files import CsvFiles
from dishlake.sources.scratch import materialize

MAX_COLUMNS = 2_000

_PLAIN_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_. -]*")
_HASH_SUFFIX_PATTERN = re.compile(r".*__[0-9a-f]{8}")


def explode_headers(csv: CsvFiles) -> DataFrame:
    """Return one row per header cell: ``file_path``, header ``width``, zero-based ``position``, ``name``."""
    cells = F.posexplode("header").alias("position", "name")
    return csv.headers.select(
        "file_path", F.size("header").alias("width"), "header"
    ).select("file_path", "width", cells)


def collect_header_names(csv: CsvFiles) -> list[str]:
    """Collect distinct non-empty names, most frequent first. :func:`split_by_column_limit` caps the count."""
    return [name for (name,) in _rank_names_by_frequency(csv).collect()]


def split_by_column_limit(csv: CsvFiles) -> tuple[CsvFiles, DataFrame | None]:
    """Return files totalling at most ``MAX_COLUMNS`` distinct names, and any rejected files with a ``reason``.

    Excess names indicate corrupt or missing headers. The most frequent names are retained.
    """
    if _rank_names_by_frequency(csv).count() <= MAX_COLUMNS:
        return csv, None
    top_names_df = F.broadcast(_rank_names_by_frequency(csv).limit(MAX_COLUMNS))
    rejected_df = (
        explode_headers(csv)
        .filter(F.col("name") != "")
        .join(top_names_df, "name", "left_anti")
    )
    rejected_df = materialize(
        rejected_df.select("file_path")
        .distinct()
        .withColumn("reason", F.lit("too_many_columns"))
    )
    return (
        replace(
            csv,
            headers=materialize(
                csv.headers.join(rejected_df, "file_path", "left_anti")
            ),
        ),
        rejected_df,
    )


def column_name(header: str, reserved: Collection[str]) -> str:
    """Return the header name, applying :func:`add_hash_suffix` if it could be ambiguous in Spark.

    The result is independent of other headers, so a name maps to the same column on every load.
    """
    is_safe = (
        _PLAIN_NAME_PATTERN.fullmatch(header)
        and not _HASH_SUFFIX_PATTERN.fullmatch(header)
        and header not in reserved
    )
    return header if is_safe else add_hash_suffix(header)


def add_hash_suffix(header: str) -> str:
    """Return a lowercase name unique to this spelling, such as ``order_id__1a2b3c4d`` for ``Order_ID``."""
    stem = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")[:60] or "column"
    return f"{stem}__{hashlib.sha256(header.encode()).hexdigest()[:8]}"


def _rank_names_by_frequency(csv: CsvFiles) -> DataFrame:
    grouped = explode_headers(csv).filter(F.col("name") != "").groupBy("name")
    counts_df = grouped.agg(F.count("*").alias("uses"), F.min("width").alias("width"))
    return counts_df.orderBy(F.desc("uses"), "width", F.desc("name")).select("name")
