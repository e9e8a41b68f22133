"""Register the gold files in the catalog so that SQL reports can query them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dishlake.sources import catalog
from dishlake.sources.partitioned import PartitionedTable

GOLD_TABLE = "daily_restaurant_metrics"

# Columns exposed to reports. The name column is stored as restaurant_name in the files.
_REPORT_COLUMNS = (
    "restaurant_id",
    "restaurant_name AS name",
    "cuisine",
    "city",
    "orders_delivered",
    "gmv",
    "avg_delivery_mins",
    "late_count",
    "late_rate",
    "dt",
)


def to_published_schema(gold_df: DataFrame) -> DataFrame:
    """Project gold rows to the published schema, for reporting without a catalog."""
    return gold_df.selectExpr(*_REPORT_COLUMNS)


@dataclass(frozen=True)
class PublishedGold:
    """The gold table, published in the catalog as ``database.name``.

    Parquet columns are resolved by name, so a table cannot rename one. ``name`` is therefore a view
    over the external table ``<name>_files``; partition pruning on ``dt`` still works through the view.
    """

    gold: PartitionedTable
    database: str
    name: str = GOLD_TABLE

    @property
    def view(self) -> str:
        """The qualified name of the view that reports query."""
        return catalog.qualify_table_name(self.database, self.name)

    @property
    def external_table(self) -> str:
        """The qualified name of the external table over the gold files."""
        return catalog.qualify_table_name(self.database, f"{self.name}_files")

    def declare(self, database_location: str | None = None) -> "PublishedGold":
        """Create the database, table and view if missing, then discover partitions. Idempotent."""
        spark = self.gold.spark
        catalog.create_database(spark, self.database, database_location)
        catalog.declare_external_table(self.gold, self.external_table)
        columns = ", ".join(_REPORT_COLUMNS)
        catalog.declare_view(
            spark, self.view, f"SELECT {columns} FROM {self.external_table}"
        )
        self.discover_days()
        return self

    def discover_days(self) -> None:
        """Sync the catalog with the partitions added or dropped since the last discovery."""
        catalog.discover_partitions(self.gold.spark, self.external_table)

    def read(self) -> DataFrame:
        """Read the published view."""
        return self.gold.spark.table(self.view)
