"""Streaming ingestion jobs that load order files into silver and store deduplicated status events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.plans import bronze
from dishlake.plans.silver import enrich_orders, with_date
from dishlake.sources import files
from dishlake.sources.scratch import cached
from dishlake.streaming.job import StreamJob, create_empty_df, filter_by_changed_keys


class CsvDropsToSilver(StreamJob):
    """Ingest order CSV files as they arrive, enrich them and append them to ``silver``.

    The stream contains only the paths of new files. Each batch reads its files with the declared
    order schema, mapping columns by each file's header. Silver rows retain their ``file_path``
    so that a retried batch can identify the rows it has already written.
    """

    feed_format = "binaryFile"
    feed_schema = {
        "path": "string",
        "modificationTime": "timestamp",
        "length": "bigint",
        "content": "binary",
    }

    def __init__(
        self, spark: SparkSession, folder: str, restaurants: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.restaurants = restaurants
        orders = create_empty_df(spark, {"file_path": "string", **schemas.ORDERS})
        self.silver = self._table("silver", enrich_orders(orders, restaurants))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("path", "_metadata.file_path")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if new_files := batch_df.collect():
            paths = [files.escape_glob(file.path) for file in new_files]
            orders = bronze.load_orders(self.spark, paths).rows
            with cached(
                enrich_orders(orders, self.restaurants, one_pass=True)
            ) as enriched:
                self.silver.append_once(
                    enriched, "file_path", [file.file_path for file in new_files]
                )

    def result(self) -> DataFrame:
        return self.silver.read()


class EventLanding(StreamJob):
    """Deduplicate status events into ``events``, regardless of how late a duplicate arrives.

    A duplicate has the same date as its original, so only the batch's date partitions are scanned.
    Retries are idempotent because events that are already stored are skipped.
    """

    feed_schema = schemas.STATUS_EVENTS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = self._table(
            "events", self.prepare(create_empty_df(spark, self.feed_schema))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_date(stream_df.drop("received_ts"), "event_ts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event = F.struct(*batch_df.columns)
        with cached(batch_df.distinct()) as incoming_df:
            existing_df = self.events.read(self.events.partitions_of(incoming_df))
            candidates = filter_by_changed_keys(
                existing_df, incoming_df, "event_id"
            ).select(event.alias("known"))
            self.events.append(
                incoming_df.join(candidates, event == F.col("known"), "left_anti")
            )

    def result(self) -> DataFrame:
        return self.events.read()
