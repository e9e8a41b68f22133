"""Read and write Parquet tables partitioned by day.

Tables use Spark's standard ``partitionBy`` layout, so any engine can read them. The only addition is a
hidden ``_meta`` folder with the schema and a rewrite journal. Concurrent writers are not supported.
"""

import json
import random
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dishlake.operators.sizes import estimate_source_bytes
from dishlake.schemas import Schema, to_ddl, quoted
from dishlake.session import default_settings, run_concurrently
from dishlake.sources import files
from dishlake.sources.journal import Journal

# Partitions are identified by the value in their folder name; Spark uses this value for null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Shuffle data is about three times the size of Parquet, so the maximum task size yields 128 MB files.
_SHUFFLE_EXPANSION = 3
_SMALLEST_TASK_BYTES = 2 * 1024**2
_LARGEST_TASK_BYTES = 384 * 1024**2

# Except on object stores, listing a few years of partitions on the driver is faster than launching a job.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}

Transform = Callable[[DataFrame], DataFrame]


class WriteStats(NamedTuple):
    """The row count and partitions observed during a write."""

    rows: int
    partitions: set[str]


@dataclass(frozen=True)
class MetadataTable:
    """An append-only table for metadata that is too large for a journal."""

    spark: SparkSession
    path: str
    schema: Schema

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, which may include duplicates if an interrupted job was rerun."""
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *([self.path] if self.exists() else [])
        )

    def add(self, df: DataFrame) -> None:
        """Append ``df``, keeping only the columns in the table's schema."""
        rebalanced_df = df.select(*self.schema).hint("rebalance")
        rebalanced_df.write.options(**_unique_attempt_options()).parquet(
            self.path, mode="append"
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path`` (a path or URI), partitioned by a date or integer ``column``."""

    spark: SparkSession
    path: str
    column: str = "dt"

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._schema_versions() or self.partitions())

    def folder(self, partition: str) -> str:
        """Return the path of a partition's folder."""
        return f"{self.path}/{self.column}={partition}"

    def partitions(self) -> list[str]:
        """List the existing partitions using only the folder names."""
        prefix = f"{self.column}="
        names = files.list_child_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def days(self) -> list[date]:
        """List the non-null partition dates, oldest first."""
        return [
            date.fromisoformat(day)
            for day in self.partitions()
            if day != NULL_PARTITION
        ]

    def partition_name(self) -> Column:
        """Return an expression for the name of each row's partition."""
        return F.coalesce(F.col(self.column).cast("string"), F.lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partitions in ``df``. The result is bounded by the number of days."""
        partitions_df = df.select(self.column).distinct().select(self.partition_name())
        return sorted(name for (name,) in partitions_df.collect())

    def schema(self) -> StructType:
        """Return the latest saved schema, or infer it from the files if another tool wrote them."""
        return self._noted_schema() or self.spark.read.parquet(self.path).schema

    def read(self, partitions: Iterable[str | date] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing other partitions' files."""
        return self._read(self.schema(), partitions)

    def _read(
        self, schema: StructType, partitions: Iterable[str | date] | None = None
    ) -> DataFrame:
        if partitions is None:
            folders = [self.path]
        else:
            folders = map(
                self.folder, sorted(set(map(str, partitions)) & set(self.partitions()))
            )
        list_on_driver = files.qualify_path(self.spark, self.path).startswith(
            ("file:", "hdfs:")
        )
        with default_settings(
            self.spark, _DRIVER_LISTING_CONF if list_on_driver else {}
        ):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        return df.select(*map(quoted, schema.names))

    def layout(self) -> DataFrame:
        """Return ``folder``, ``row_count``, ``files`` and ``bytes`` per partition. Reads no data columns."""
        grouped_by_file = self.read().groupBy(
            self.column, "_metadata.file_path", "_metadata.file_size"
        )
        folder = F.element_at(F.split("file_path", "/"), -2).alias("folder")
        return (
            grouped_by_file.count()
            .groupBy(self.column, folder)
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("files"),
                F.sum("file_size").alias("bytes"),
            )
        )

    def overwrite(self, df: DataFrame) -> WriteStats:
        """Overwrite the whole table, including partitions absent from ``df``."""
        files.require_replaceable(self.spark, self.path, f"{self.column}=")
        stats = self._write(self._rebalanced(df), "overwrite", "static")
        self._note_schema(df.schema)
        return stats

    def append(self, df: DataFrame, arrange: Transform | None = None) -> WriteStats:
        """Append ``df`` as new files. ``arrange`` overrides how rows are distributed across tasks."""
        self.recover()
        self.declare(df.schema)
        return self._write((arrange or self._rebalanced)(df), "append", "static")

    def append_once(
        self, df: DataFrame, source_col: str, source_ids: list
    ) -> list[str]:
        """Append idempotently: a retry creates no duplicates, even after a partial write.

        ``df`` must consist of all rows whose ``source_col``, such as the drop or the source file,
        is in ``source_ids``. Returns the affected partitions.
        """
        self.recover()
        self.declare(df.schema)
        partitions = self.partitions_of(df)
        matches_source = F.col(source_col).isin(source_ids).eqNullSafe(True)
        if self.read(partitions).filter(matches_source).count():
            self.rewrite(
                partitions,
                lambda existing_df: existing_df.filter(~matches_source).unionByName(
                    df, allowMissingColumns=True
                ),
            )
        else:
            self.append(df)
        return partitions

    def replace(self, partitions: Iterable[str | date], df: DataFrame) -> WriteStats:
        """Overwrite the partitions present in ``df``, and truncate the rest of ``partitions``.

        Use this for data derived from another table, where a retry repairs a partial write.
        For data derived from this table, use :meth:`rewrite`.
        """
        self.recover()
        self.declare(df.schema)
        stats = self._write(self._rebalanced(df), "overwrite", "dynamic")
        self._overwrite_with_nothing(set(map(str, partitions)) - stats.partitions)
        return stats

    def rewrite(
        self,
        partitions: list[str],
        transform: Transform,
        *,
        step: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        arrange: Transform | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, without risking data loss.

        The output must stay within ``partitions`` and is written once, as final files in a staging
        folder. ``verify`` can raise to abort. The rewrite is journalled before any old file is deleted,
        so :meth:`recover` can complete it after a crash. A named ``step`` is applied at most once.
        """
        self.recover()
        step = step or uuid4().hex
        if not partitions or self.rewritten_by(step) is not None:
            return
        df = transform(self.read(partitions))
        self.declare(df.schema)
        with files.staging_folder(self.spark, f"{self.path}/_meta/staged") as folder:
            staging_table = PartitionedTable(self.spark, folder, self.column)
            staged_partitions = staging_table._write(
                (arrange or self._rebalanced)(df), "append", "static"
            ).partitions
            if unexpected := staged_partitions - set(partitions):
                raise ValueError(
                    f"the new rows fall outside the rewritten partitions: {sorted(unexpected)}"
                )
            if verify:
                verify(staging_table._read(df.schema))
            details = {
                "rows": folder.removeprefix(self.path),
                "partitions": partitions,
                "files": {
                    partition: len(staging_table._file_names(partition))
                    for partition in staged_partitions
                },
            }
            self._rewrites.begin(step, **details)
            self._swap_in(details)
            self._rewrites.finish(step)

    def rewritten_by(self, step: str) -> list[str] | None:
        """Return the partitions replaced by the rewrite named ``step``, or None if it has not completed."""
        details = self._rewrites.details(step)
        return details["partitions"] if details else None

    def recover(self) -> None:
        """Complete any rewrite that was interrupted while replacing files."""
        for step, details in self._rewrites.unfinished().items():
            self._swap_in(details)
            self._rewrites.finish(step)

    def declare(self, schema: StructType) -> None:
        """Save the schema, merging in new columns, so that the table is readable even when empty."""
        current_schema = self.schema() if self.exists() else StructType()
        for name in set(current_schema.names) & set(schema.names):
            current_type, new_type = (
                struct[name].dataType.simpleString()
                for struct in (current_schema, schema)
            )
            if current_type != new_type:
                raise TypeError(
                    f"{name} is {current_type} in {self.path}, but {new_type} in the new rows"
                )
        if new_fields := [
            field for field in schema if field.name not in current_schema.names
        ]:
            self._note_schema(StructType(current_schema.fields + new_fields))

    def journal(self, name: str) -> Journal:
        """Return a journal stored under ``_meta``. Overwriting this table deletes it."""
        return Journal(self.spark, f"{self.path}/_meta/{name}")

    def side_table(self, name: str, schema: Schema) -> MetadataTable:
        """Return a metadata table stored under ``_meta``. Overwriting this table deletes it."""
        return MetadataTable(self.spark, f"{self.path}/_meta/{name}", schema)

    @property
    def _rewrites(self) -> Journal:
        return self.journal("rewrites")

    def _schema_versions(self) -> list[str]:
        names = files.list_child_names(self.spark, f"{self.path}/_meta/schema")
        return [
            f"{self.path}/_meta/schema/{name}"
            for name in names
            if name.endswith(".json")
        ]

    def _noted_schema(self) -> StructType | None:
        versions = self._schema_versions()
        if not versions:
            return None
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, versions[-1]))
        )

    def _note_schema(self, schema: StructType) -> None:
        version = len(self._schema_versions())
        files.write_text_atomic(
            self.spark, f"{self.path}/_meta/schema/{version:04}.json", schema.json()
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files; adaptive execution splits large partitions."""
        return df.hint("rebalance", self.column)

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> WriteStats:
        observation = Observation()
        writer = (
            df.observe(
                observation,
                F.count("*").alias("rows"),
                F.count_if(F.isnull(self.column)).alias("nulls"),
                F.collect_set(self.column).cast("array<string>").alias("partitions"),
            )
            .write.partitionBy(self.column)
            .options(**_unique_attempt_options())
        )
        with default_settings(df.sparkSession, _adaptive_write_conf(df)):
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path, mode=mode
            )
        metrics = observation.get
        null_partitions = [NULL_PARTITION] if metrics["nulls"] else []
        return WriteStats(metrics["rows"], {*metrics["partitions"], *null_partitions})

    def _file_names(self, partition: str) -> list[str]:
        names = files.list_child_names(self.spark, self.folder(partition))
        return [name for name in names if not name.startswith(("_", "."))]

    def _swap_in(self, details: dict) -> None:
        """Commit a journalled rewrite by replacing the old files with the staged ones. Idempotent."""
        staging_table = PartitionedTable(
            self.spark, self.path + details["rows"], self.column
        )
        empty_df = self.read([])

        def commit_partition(partition: str, file_count: int) -> None:
            names = staging_table._file_names(partition)
            # If any staged file has moved, the old ones are already deleted. An empty partitioned write adds no files.
            if len(names) == file_count:
                writer = empty_df.write.partitionBy(self.column).option(
                    "partitionOverwriteMode", "static"
                )
                writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
                writer.parquet(self.folder(partition), mode="overwrite")
            for name in names:
                files.move(
                    self.spark,
                    *(
                        f"{table.folder(partition)}/{name}"
                        for table in (staging_table, self)
                    ),
                )

        run_concurrently(
            self.spark,
            *(partial(commit_partition, *item) for item in details["files"].items()),
            at_once=8,
        )
        self._overwrite_with_nothing(set(details["partitions"]) - set(details["files"]))
        self.spark.catalog.refreshByPath(self.path)

    def _overwrite_with_nothing(self, partitions: set[str]) -> None:
        """Truncate ``partitions`` explicitly, since a dynamic overwrite skips partitions with no new rows."""
        if not (partitions := partitions and partitions & set(self.partitions())):
            return
        view = f"table_{uuid4().hex}"
        empty_df = self.read([]).drop(self.column)
        self.spark.read.schema(self.schema()).parquet(self.path).createTempView(view)
        try:
            for partition in partitions:
                value = "NULL" if partition == NULL_PARTITION else f"'{partition}'"
                target = f"{view} PARTITION ({quoted(self.column)} = {value})"
                self.spark.sql(
                    f"INSERT OVERWRITE {target} SELECT * FROM {{nothing}}",
                    nothing=empty_df,
                )
        finally:
            self.spark.catalog.dropTempView(view)


def _unique_attempt_options() -> dict[str, int]:
    """Return options with a unique attempt ID, so a job never commits a killed job's leftover task files."""
    return {"mapreduce.job.application.attempt.id": random.randrange(1, 2**31)}


def _adaptive_write_conf(df: DataFrame) -> dict[str, str]:
    """Return adaptive execution settings that split skewed days into about one core's share per task.

    Small days are not coalesced into one task either, since file open overhead dominates their write cost.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = _SHUFFLE_EXPANSION * estimate_source_bytes(df) // cores
    target_bytes = min(max(bytes_per_core, _SMALLEST_TASK_BYTES), _LARGEST_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
