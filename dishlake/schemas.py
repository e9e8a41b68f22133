"""Input schemas, defined as ordered mappings from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from dishlake.errors import MissingColumnsError

Schema = Mapping[str, str]

MONEY = "decimal(18,2)"

# In both change logs, this op deletes a row and any other op is an upsert.
DELETE = "DELETE"

ORDER_STATE: Schema = {
    "order_id": "bigint",
    "restaurant_id": "bigint",
    "city": "string",
    "status": "string",
    "order_ts": "timestamp_ntz",
    "delivered_ts": "timestamp_ntz",
    "order_value": MONEY,
    "late_delivery": "int",
}

ORDERS: Schema = {
    **ORDER_STATE,
    "customer_id": "bigint",
    "distance_m": "int",
    "note": "string",
}

ORDERS_WITH_DROP_DATE: Schema = {**ORDERS, "drop_date": "date"}

# Columns added to orders in the silver layer.
ADDED_IN_SILVER = ("dt", "restaurant_name", "cuisine", "corrected")

RESTAURANTS: Schema = {
    "restaurant_id": "bigint",
    "name": "string",
    "cuisine": "string",
    "city": "string",
    "address": "string",
    "licence_no": "string",
}

CSV_LINES: Schema = {"file_path": "string", "line_no": "bigint", "line": "string"}

ORDER_CORRECTIONS: Schema = {
    "correction_id": "bigint",
    "corrected_ts": "timestamp_ntz",
    "op": "string",
    **ORDER_STATE,
}

RESTAURANT_CHANGES: Schema = {
    "change_id": "bigint",
    "changed_ts": "timestamp_ntz",
    "op": "string",
    "restaurant_id": "bigint",
    "name": "string",
    "cuisine": "string",
}

STATUS_EVENTS: Schema = {
    "event_id": "bigint",
    "order_id": "bigint",
    "restaurant_id": "bigint",
    "city": "string",
    "status": "string",
    "event_ts": "timestamp_ntz",
    "received_ts": "timestamp_ntz",
}


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Fail fast if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lack required columns: {', '.join(missing)}"
        )
