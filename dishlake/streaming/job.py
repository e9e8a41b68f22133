"""Base class for checkpointed streaming jobs, and helpers for merging micro-batches into tables.

These jobs must accept arbitrarily late data. A watermark could never evict their state, so it is
kept in partitioned tables instead of the state store. Each batch appends order-level or event-level
records and rewrites only aggregates, for the affected date partitions.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dishlake import schemas
from dishlake.operators.joins import lookup_join
from dishlake.sources.partitioned import PartitionedTable, Transform
from dishlake.sources.scratch import scratch_scope

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A job that streams files from an input directory and stores its tables and checkpoint in ``folder``."""

    feed_format = "parquet"
    feed_schema: schemas.Schema

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def feed(
        self, input_dir: str, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Return a stream of new files found recursively under ``input_dir``, oldest first."""
        reader = self.spark.readStream.format(self.feed_format).schema(
            schemas.to_ddl(self.feed_schema)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The default maxFileAge would skip files with a timestamp over a week older than the newest file.
        return reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(
            input_dir
        )

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query on any stream with the job's schema. By default, stop once caught up."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW_TRIGGER))
            .start()
        )

    def run(self, stream_df: DataFrame, **trigger) -> None:
        """Call :meth:`start` and block until the query terminates or fails."""
        query = self.start(stream_df, **trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as Spark retries an interrupted batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)

    def _table(self, name: str, template_df: DataFrame) -> PartitionedTable:
        """Declare table ``name`` with the schema of ``template_df`` so it is readable before any batch."""
        table = PartitionedTable(self.spark, f"{self.folder}/{name}")
        table.declare(template_df.schema)
        return table


def create_empty_df(spark: SparkSession, schema: schemas.Schema) -> DataFrame:
    """Create an empty DataFrame, used to derive the schemas of a job's tables."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet()


def merge_batch(
    table: PartitionedTable,
    changes: DataFrame,
    combine: Transform,
    batch_id: int,
    find_superseded: Transform | None = None,
) -> list[str]:
    """Merge ``changes`` into their date partitions once per batch and return the affected dates.

    If a change can supersede rows in another partition, ``find_superseded`` selects them from the table.
    """
    step = f"batch-{batch_id}"
    table.recover()
    days = table.rewritten_by(step)
    if days is None:
        affected_dates = changes.select("dt")
        if find_superseded:
            affected_dates = affected_dates.union(
                find_superseded(table.read()).select("dt")
            )
        days = table.partitions_of(affected_dates)
        table.rewrite(
            days,
            lambda existing_df: combine(existing_df.unionByName(changes)),
            step=step,
        )
    return days


def filter_by_changed_keys(
    existing_df: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the existing rows whose ``key`` appears in ``changes``.

    IDs tend to increase over time, so a range filter lets the scan skip most old files using their statistics.
    """
    min_key, max_key = changes.agg(F.min(key), F.max(key)).first()
    candidates = existing_df.filter(F.col(key).between(min_key, max_key))
    return lookup_join(candidates, changes.select(key), [key], "left_semi")
