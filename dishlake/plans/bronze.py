"""Bronze layer: load the CSV inputs as typed rows, without cleaning, trimming or rejecting any."""

import logging
from collections.abc import Collection
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.schemas import ADDED_IN_SILVER, ORDERS, RESTAURANTS, Schema
from dishlake.sources.csv_files import CsvFiles
from dishlake.sources.csv_names import (
    column_name,
    collect_header_names,
    add_hash_suffix,
    split_by_column_limit,
)
from dishlake.sources.csv_types import infer_schema
from dishlake.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


class Columns(StrEnum):
    """Columns to load: declared only, all with undeclared ones as strings, or all with inferred types."""

    DECLARED = "declared"
    ALL = "all"
    INFERRED = "inferred"


class Loaded(NamedTuple):
    """Result of a load: typed ``rows`` with their ``file_path``, the file list, and any quarantined files.

    The files are read lazily. ``row_count`` is set by :meth:`parsed_once`.
    """

    what: str
    rows: DataFrame
    files: DataFrame
    set_aside: DataFrame | None = None
    row_count: int | None = None

    def parsed_once(self) -> "Loaded":
        """Materialize and count the rows, so joins have size statistics and do not re-parse the CSV."""
        rows, metrics = materialize_with_metrics(self.rows, rows=F.count("*"))
        log.info("loaded %d %s", metrics["rows"], self.what)
        return self._replace(rows=rows, row_count=metrics["rows"])


def load_orders(
    spark: SparkSession, path: str | list[str], columns: Columns = Columns.DECLARED
) -> Loaded:
    """Load the order files at ``path``, resolving columns by header name.

    ``drop_date`` is parsed from the file's ``dt=`` partition directory, if any. A header name that
    collides with another column (case-insensitively) gets a suffix. Schema inference requires an
    extra pass.
    """
    csv = CsvFiles.open(spark, path)
    return _load(
        "orders",
        csv,
        ORDERS,
        columns,
        ADDED_IN_SILVER,
        drop_date=parse_partition_date(),
    )


def load_restaurants(
    spark: SparkSession, path: str | list[str], columns: Columns = Columns.DECLARED
) -> Loaded:
    """Load the restaurant files at ``path`` the same way as orders, keeping duplicate and null ids."""
    return _load("restaurants", CsvFiles.open(spark, path), RESTAURANTS, columns)


def parse_partition_date() -> Column:
    """Parse the date from the innermost dt=D-M-YYYY or dt=YYYY-MM-DD directory in ``file_path``."""
    date_str = F.regexp_extract("file_path", r".*/dt=(\d+-\d+-\d+)/", 1)
    return F.regexp_replace(
        date_str, r"^(\d\d?)-(\d\d?)-(\d{4})$", "$3-$2-$1"
    ).try_cast("date")


def _load(
    dataset_name: str,
    csv: CsvFiles,
    declared_schema: Schema,
    columns: Columns,
    reserved_names: Collection[str] = (),
    **metadata_columns: Column,
) -> Loaded:
    schema = declared_schema
    header_by_column = {}
    quarantined_files = None
    used_names = {"file_path", *metadata_columns, *reserved_names}
    if columns != Columns.DECLARED:
        csv, quarantined_files = split_by_column_limit(csv)
    if quarantined_files is not None:
        log.warning(
            "set aside %d files of %s, such as %s",
            quarantined_files.count(),
            dataset_name,
            quarantined_files.first(),
        )
    if columns == Columns.ALL:
        header_by_column = {
            column_name(name, used_names): name
            for name in sorted(collect_header_names(csv) - declared_schema.keys())
        }
        schema = {**declared_schema, **dict.fromkeys(header_by_column, "string")}
    elif columns == Columns.INFERRED and (types := infer_schema(csv)):
        aliases = {}
        for name in collect_header_names(csv):
            aliases[name] = (
                add_hash_suffix(name)
                if name.lower() in used_names or name.startswith("_")
                else name
            )
            used_names.add(name.lower())
        schema = {aliases[name]: types[name] for name in types}
        header_by_column = {aliases[name]: name for name in types}
    files = csv.headers.select("file_path").withColumns(metadata_columns)
    return Loaded(
        dataset_name,
        csv.typed(schema, header_by_column, **metadata_columns),
        files,
        quarantined_files,
    )
