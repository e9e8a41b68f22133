"""Deduplicate orders, keeping the latest version of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.operators.latest import get_max_row_per_key
from dishlake.plans.silver import with_date
from dishlake.sources.partitioned import PartitionedTable
from dishlake.sources.scratch import store

# Sort key that determines the latest version; the columns after the first three are only tie-breakers.
_VERSION_ORDER = (
    "drop_date",
    "delivered_ts",
    "order_value",
    "restaurant_id",
    "city",
    "status",
    "order_ts",
    "late_delivery",
    "customer_id",
    "distance_m",
    "note",
)


def get_latest_versions(
    orders: DataFrame, told_apart_by: str | None = None
) -> DataFrame:
    """Return the latest row per non-null ``order_id``, unchanged except for an added ``versions`` count.

    Rows with a null id are dropped unless ``told_apart_by`` names a secondary key column. That column
    must be constant across all rows with a non-null id.
    """
    if told_apart_by:
        return get_max_row_per_key(
            orders, ["order_id", told_apart_by], _VERSION_ORDER, versions=F.count("*")
        )
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    return get_max_row_per_key(
        orders_with_id, ["order_id"], _VERSION_ORDER, versions=F.count("*")
    )


def deduplicate(orders: DataFrame, target: PartitionedTable, null_id_path: str) -> int:
    """Write the latest versions by order date and return their count. Null-id rows go to ``null_id_path``."""
    store(orders.filter(F.col("order_id").isNull()), null_id_path)
    return target.overwrite(with_date(get_latest_versions(orders))).rows
