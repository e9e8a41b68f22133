"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dishlake.schemas import Schema, to_ddl, quoted
from dishlake.sources import files
from dishlake.sources.partitioned import PartitionedTable


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_column_types(table: PartitionedTable) -> Schema:
    return {field.name: field.dataType.simpleString() for field in table.schema()}


def _describe_table_field(spark: SparkSession, name: str, field: str) -> str | None:
    row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter(F.col("col_name") == field)
        .first()
    )
    return row and row.data_type


def qualify_table_name(database: str, name: str) -> str:
    """Return the quoted, database-qualified identifier of a table or view."""
    return f"{quoted(database)}.{quoted(name)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the session's warehouse directory."""
    location_clause = (
        f" LOCATION {_quote_sql_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")


def declare_external_table(table: PartitionedTable, name: str) -> None:
    """Register the table's files as external table ``name`` if it does not exist. No data is copied.

    Column types come from the stored table, so the definition always matches the files.
    Raises if an existing table has a different location or types, since reports would read wrong data.
    """
    spark = table.spark
    location = files.qualify_path(spark, table.path)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({to_ddl(_get_column_types(table))}) USING parquet "
            f"PARTITIONED BY ({quoted(table.column)}) LOCATION {_quote_sql_literal(location)}"
        )
        return
    if _describe_table_field(spark, name, "Location") != location:
        raise ValueError(f"{name} already exists and does not lie at {location}")
    if stale_columns := set(spark.table(name).dtypes) - set(
        _get_column_types(table).items()
    ):
        raise ValueError(
            f"{name} declares columns that its files do not have: {sorted(stale_columns)}"
        )


def declare_view(spark: SparkSession, name: str, query: str) -> None:
    """Create view ``name`` from ``query`` if it does not exist. Raises on a conflicting definition."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
    elif _describe_table_field(spark, name, "View Text") != query:
        raise ValueError(f"{name} already exists and is not the view: {query}")


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Sync the catalog with storage, adding new partitions and dropping missing ones."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
