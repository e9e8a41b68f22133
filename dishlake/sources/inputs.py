"""Readers for the raw Parquet source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dishlake import schemas


@dataclass(frozen=True)
class Inputs:
    """The ``<name>.parquet`` tables in ``data_dir`` (a path or URI), read with explicit schemas."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(schema))
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def orders(self) -> DataFrame:
        """Orders from the daily drops, typed but not cleaned."""
        return self._read("food_orders", schemas.ORDERS_WITH_DROP_DATE)

    @property
    def restaurants(self) -> DataFrame:
        """The restaurant dimension; IDs may be null or duplicated."""
        return self._read("restaurants", schemas.RESTAURANTS)

    @property
    def order_lines(self) -> DataFrame:
        """Archived order CSV files, one row per line."""
        return self._read("order_csv_lines", schemas.CSV_LINES)

    @property
    def restaurant_lines(self) -> DataFrame:
        """Archived restaurant CSV files, one row per line."""
        return self._read("restaurant_csv_lines", schemas.CSV_LINES)

    @property
    def corrections(self) -> DataFrame:
        """The change log of order corrections and deletes."""
        return self._read("order_corrections", schemas.ORDER_CORRECTIONS)

    @property
    def restaurant_changes(self) -> DataFrame:
        """The change log for the restaurant dimension."""
        return self._read("restaurant_changes", schemas.RESTAURANT_CHANGES)

    @property
    def status_events(self) -> DataFrame:
        """The recorded stream of order status events."""
        return self._read("order_status_events", schemas.STATUS_EVENTS)
