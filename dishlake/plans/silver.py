"""Silver layer: all orders, enriched with order date, restaurant name and cuisine."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dishlake import schemas
from dishlake.operators.joins import lookup_join
from dishlake.operators.sizes import fits_broadcast
from dishlake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)


def with_date(df: DataFrame, source: str = "order_ts", target: str = "dt") -> DataFrame:
    """Add or replace ``target`` with ``source`` cast to a date, or null if the cast fails."""
    return df.withColumn(target, F.col(source).try_cast("date"))


def enrich_orders(
    orders: DataFrame,
    restaurants: DataFrame,
    join_key: str = "restaurant_id",
    *,
    one_pass: bool = False
) -> DataFrame:
    """Return all order columns plus ``dt``, ``restaurant_name`` and ``cuisine``.

    This is a plain left join: all statuses are kept, null or unmatched ids get null details, and
    duplicate restaurant ids fan out their orders. ``city`` always comes from the order.
    ``one_pass`` skips the extra scan of the orders that detects skewed keys, which suits CSV input.
    """
    schemas.require_columns(orders, [join_key, "order_ts"], "orders")
    schemas.require_columns(restaurants, [join_key, "name", "cuisine"], "restaurants")
    details = restaurants.select(
        join_key, F.col("name").alias("restaurant_name"), "cuisine"
    )
    orders, details = _align_join_key_types(
        cast_measure_columns(orders), details, join_key
    )
    orders = with_date(orders).drop("restaurant_name", "cuisine")
    if fits_broadcast(details):
        return lookup_join(orders, details, [join_key])
    # Deduplicate restaurant rows to shrink the shuffle, then restore the duplicates after the join.
    deduplicated = details.groupBy(*details.columns).agg(F.count("*").alias("_copies"))
    duplicate_index = F.explode_outer(F.sequence(F.lit(1), "_copies"))
    joined = lookup_join(orders, deduplicated, [join_key], salted=not one_pass)
    return joined.withColumn("_copies", duplicate_index).drop("_copies")


def build_silver(
    orders: DataFrame,
    restaurants: DataFrame,
    silver: PartitionedTable,
    *,
    one_pass: bool = False
) -> int:
    """Overwrite the silver table and return its row count."""
    count = silver.overwrite(enrich_orders(orders, restaurants, one_pass=one_pass)).rows
    log.info("silver holds %d rows at %s", count, silver.path)
    return count


def get_undeclared_columns(schema: StructType) -> dict[str, str]:
    """Map each CSV column outside the declared orders schema to its original header name."""
    header_by_column = {
        field.name: field.metadata["header"]
        for field in schema
        if "header" in field.metadata
    }
    return {
        name: header
        for name, header in header_by_column.items()
        if header not in schemas.ORDERS
    }


def unpivot_undeclared_columns(silver: PartitionedTable) -> DataFrame:
    """Unpivot silver's undeclared columns into ``extra_column`` and ``extra_value``.

    Each order yields one row per non-null undeclared value, or a single row with nulls if it has none.
    """
    undeclared_columns = get_undeclared_columns(silver.schema())
    headers = F.lit(list(undeclared_columns.values())).cast("array<string>")
    values = F.array(*map(schemas.quoted, undeclared_columns)).cast("array<string>")
    entries = F.arrays_zip(headers, values).cast(
        "array<struct<extra_column: string, extra_value: string>>"
    )
    non_null_entries = F.filter(entries, lambda entry: entry["extra_value"].isNotNull())
    declared_columns = (
        schemas.quoted(name)
        for name in silver.schema().names
        if name not in undeclared_columns
    )
    return silver.read().select(*declared_columns, F.inline_outer(non_null_entries))


def cast_measure_columns(orders: DataFrame) -> DataFrame:
    """Cast the columns used in the metrics to their expected types.

    Type inference falls back to string if a single value is malformed, and some sources send the
    late flag as true/false. Values that cannot be cast become null.
    """
    types = dict(orders.dtypes)
    casts = {
        name: F.col(name).try_cast(schemas.ORDERS[name])
        for name in ("order_ts", "delivered_ts", "order_value")
        if types.get(name) == "string"
    }
    if types.get("late_delivery") in ("string", "boolean"):
        flag = F.col("late_delivery")
        casts["late_delivery"] = F.coalesce(
            flag.try_cast("int"), flag.try_cast("boolean").cast("int")
        )
    return orders.withColumns(casts)


def _align_join_key_types(
    left: DataFrame, right: DataFrame, join_key: str
) -> list[DataFrame]:
    """Cast both join keys to bigint if exactly one is a string; invalid values become null."""
    if [dict(df.dtypes)[join_key] for df in (left, right)].count("string") != 1:
        return [left, right]
    return [
        df.withColumn(join_key, F.col(join_key).try_cast("bigint"))
        for df in (left, right)
    ]
