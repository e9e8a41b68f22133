"""Read CSV files using each file's own header.

Spark maps the columns of all files by position, which mislabels a drop with reordered, extra or
missing columns. Here, cells are read by position and then mapped to columns by their file's header.
Header discovery reads one line per split. Records are then scanned once, with large files spread across
tasks. A line may have any number of cells, but multiline records are not supported.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.functions.cells import is_blank, parse_cell, split_cells
from dishlake.operators.sizes import repartition_if_small
from dishlake.schemas import Schema
from dishlake.sources.scratch import materialize_with_metrics
from dishlake.sources.text_splits import TextSplits

# Broadcast threshold in uncompressed bytes, including per-file overhead. Above it, a shuffle join is used.
HEADER_BROADCAST_BYTES = 256 * 1024**2
_BYTES_PER_FILE = 200


@dataclass(frozen=True)
class CsvFiles:
    """The ``headers`` and non-blank ``lines`` of a set of CSV files.

    A file's first non-blank line is its header, identified by ``place`` in ``headers``. Every subsequent
    line is a record, even if it repeats the header.
    """

    headers: DataFrame
    lines: DataFrame
    header_bytes: int

    @classmethod
    def open(cls, spark: SparkSession, paths: str | list[str]) -> "CsvFiles":
        """Read files, globs or folders recursively, without inferring partition columns."""
        splits = TextSplits.open(spark, paths)
        lines_df = splits.lines().select(
            "file_path", F.when(F.col("opens_split"), F.col("split")), "line"
        )
        return cls._of(
            *(
                df.toDF("file_path", "place", "line")
                for df in (splits.first_lines(), lines_df)
            )
        )

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "CsvFiles":
        """Read archived lines. Records keep their ``line_no``, and headers include a ``records`` count."""
        lines_df = lines_df.filter(~is_blank(F.col("line"))).withColumn(
            "place", F.col("line_no")
        )
        return cls._of(
            lines_df,
            repartition_if_small(lines_df),
            (F.count("*") - 1).alias("records"),
        )

    @classmethod
    def _of(
        cls, candidates_df: DataFrame, lines_df: DataFrame, *extra_aggs: Column
    ) -> "CsvFiles":
        first_lines_df = candidates_df.groupBy("file_path").agg(
            F.min("place").alias("place"),
            F.min_by("line", "place").alias("line"),
            *extra_aggs
        )
        size_bytes = (
            F.octet_length("file_path") + F.octet_length("line") + _BYTES_PER_FILE
        )
        headers_df, metrics = materialize_with_metrics(
            first_lines_df.withColumn("header", split_cells(F.col("line"))),
            size=F.sum(size_bytes),
        )
        return cls(headers_df, lines_df, metrics["size"] or 0)

    def records(self, **header_exprs: Column) -> DataFrame:
        """Return the records with their ``cells`` and any ``header_exprs``, evaluated once per file."""
        aliased_exprs = (expr.alias(name) for name, expr in header_exprs.items())
        headers_df = self.headers.select(
            "file_path", F.col("place").alias("header_place"), *aliased_exprs
        )
        join_hint = (
            "broadcast"
            if self.header_bytes <= HEADER_BROADCAST_BYTES
            else "shuffle_hash"
        )
        lines_df = self.lines.join(headers_df.hint(join_hint), "file_path")
        records_df = lines_df.filter(~F.col("place").eqNullSafe(F.col("header_place")))
        return records_df.withColumn("cells", split_cells(F.col("line"))).drop(
            "place", "header_place"
        )

    def typed(
        self,
        schema: Schema,
        header_map: Mapping[str, str] | None = None,
        **header_exprs: Column
    ) -> DataFrame:
        """Return ``file_path``, the parsed ``schema`` columns and any per-file ``header_exprs``.

        Empty, missing and malformed cells become null. A column in ``header_map`` is read from the mapped
        header name, which is stored in the column's metadata under ``header``.
        """
        header_map = header_map or {}
        df = self.records(
            positions=header_positions(header_map.get(name, name) for name in schema),
            **header_exprs
        )

        def parse_column(name: str, cell: Column) -> Column:
            metadata = {"header": header_map[name]} if name in header_map else None
            return parse_cell(cell, schema[name]).alias(name, metadata=metadata)

        return df.select(
            "file_path",
            *(parse_column(*item) for item in bind_cells_by_header(schema).items()),
            *header_exprs
        )


def header_positions(names: Iterable[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in ``header``, or -1 if missing."""
    return F.array(
        *((F.array_position("header", name) - 1).cast("int") for name in names)
    )


def bind_cells_by_header(schema: Schema) -> dict[str, Column]:
    """Map each column to its raw cell. Requires a ``positions`` column from :func:`header_positions`."""
    return {
        name: F.get("cells", F.col("positions")[index])
        for index, name in enumerate(schema)
    }
