"""The current restaurant list, kept up to date from the change log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.operators.latest import get_max_row_per_key
from dishlake.sources.journal import Journal
from dishlake.sources.partitioned import PartitionedTable


def deduplicate_restaurants(restaurants: DataFrame) -> DataFrame:
    """Keep the first row per non-null id, ordered by name, then cuisine, with nulls last."""
    sort_key = F.struct(
        F.col("name").isNull().alias("lacks_name"),
        "name",
        F.col("cuisine").isNull().alias("lacks_cuisine"),
        "cuisine",
    )
    return (
        restaurants.filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.min(sort_key).alias("row"))
        .select("restaurant_id", "row.name", "row.cuisine")
    )


@dataclass(frozen=True)
class RestaurantTable:
    """One row per restaurant at ``path``, hash-bucketed so that a merge rewrites only affected buckets.

    Each row tracks the change that last set it, and deleted ids are kept as tombstones. A late-arriving
    older change therefore never overwrites newer state, and change logs can be merged in any order.
    """

    spark: SparkSession
    path: str

    def create(self, restaurants: DataFrame, buckets: int = 16) -> None:
        """Initialize the table from a snapshot of the restaurant list, overwriting existing data."""
        cdc_defaults = {
            "changed_ts": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
        self._table.overwrite(
            _with_bucket(
                deduplicate_restaurants(restaurants).withColumns(cdc_defaults), buckets
            )
        )
        self._settings.record("created", buckets=buckets)

    def merge(self, changes: DataFrame) -> None:
        """Apply upserts and deletes by ``restaurant_id``. The merge is idempotent."""
        updates = changes.withColumn("deleted", F.col("op") == schemas.DELETE).drop(
            "op"
        )
        updates = _with_bucket(updates, self._settings.details("created")["buckets"])
        self._table.rewrite(
            self._table.partitions_of(updates),
            lambda existing: get_max_row_per_key(
                existing.unionByName(updates),
                ["restaurant_id"],
                ["changed_ts", "change_id"],
            ),
        )

    def read(self) -> DataFrame:
        """Return the current, non-deleted restaurants; ``changed_ts`` is null for those never changed."""
        current = self._table.read().filter(~F.col("deleted"))
        return current.select("restaurant_id", "name", "cuisine", "changed_ts")

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, "bucket")

    @property
    def _settings(self) -> Journal:
        return self._table.journal("settings")


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("restaurant_id"), F.lit(buckets)))
