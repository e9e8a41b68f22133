"""Entry points for running the batch pipeline and its stages on a directory of input tables.

Each function takes ``(spark, data_dir)``. Any output is written to a new directory under the
session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.functions import orders as order
from dishlake.functions.numbers import money_as_double
from dishlake.operators.joins import lookup_join
from dishlake.plans import bronze, full_run
from dishlake.plans.bronze import Columns
from dishlake.plans.gold import (
    GOLD_KEY,
    compute_city_metrics_from_totals,
    aggregate_gold_totals,
    compute_metrics_from_orders,
    list_recent_days,
    compute_restaurant_metrics,
    show_sample,
    write_gold,
)
from dishlake.plans.publish import to_published_schema
from dishlake.plans.silver import enrich_orders, with_date
from dishlake.plans.workspace import (
    publish_to_new_database,
    create_temp_table,
    restore_temp_csv,
    build_temp_gold,
    build_temp_silver,
)
from dishlake.session import run_concurrently
from dishlake.sources.csv_files import CsvFiles
from dishlake.sources.csv_types import infer_types_by_file
from dishlake.sources.inputs import Inputs
from dishlake.sources.line_archive import with_archived_paths
from dishlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_output_path,
)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver and gold tables from the order and restaurant CSV files and return gold."""
    inputs = Inputs(spark, data_dir)
    orders_path, restaurants_path = run_concurrently(
        spark,
        lambda: restore_temp_csv(inputs.order_lines),
        lambda: restore_temp_csv(inputs.restaurant_lines),
    )
    silver_path = new_output_path(spark, "silver")
    gold_path = new_output_path(spark, "gold")
    locations = full_run.Locations(
        orders_path, restaurants_path, silver_path, gold_path
    )
    return money_as_double(full_run.run(spark, locations).gold)


def bronze_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order CSV drops as typed, uncleaned rows, regardless of each file's column layout."""
    lines = Inputs(spark, data_dir).order_lines
    orders = (
        bronze.load_orders(spark, restore_temp_csv(lines))
        .parsed_once()
        .rows.drop("drop_date")
    )
    return money_as_double(with_archived_paths(orders, lines))


def bronze_restaurants_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restaurant CSV files as typed, uncleaned rows."""
    lines = Inputs(spark, data_dir).restaurant_lines
    restaurants = (
        bronze.load_restaurants(spark, restore_temp_csv(lines)).parsed_once().rows
    )
    return with_archived_paths(restaurants, lines)


def bronze_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to reveal schema drift."""
    inputs = Inputs(spark, data_dir)

    def infer_column_types(table: str, lines: DataFrame) -> DataFrame:
        types = infer_types_by_file(CsvFiles.from_lines(lines))
        return types.select(F.lit(table).alias("source_table"), "*")

    return infer_column_types("order_csv_lines", inputs.order_lines).union(
        infer_column_types("restaurant_csv_lines", inputs.restaurant_lines)
    )


def csv_orders_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the order CSV drops with an inferred schema."""
    csv_dir = restore_temp_csv(Inputs(spark, data_dir).order_lines)
    return bronze.load_orders(spark, csv_dir, Columns.INFERRED).rows.drop(
        "file_path", "drop_date"
    )


def csv_restaurants_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the restaurant CSV files with an inferred schema."""
    csv_dir = restore_temp_csv(Inputs(spark, data_dir).restaurant_lines)
    return bronze.load_restaurants(spark, csv_dir, Columns.INFERRED).rows.drop(
        "file_path"
    )


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's date from its timestamp."""
    return with_date(Inputs(spark, data_dir).orders).select(
        "order_id", "order_ts", "dt"
    )


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders, which are the ones counted in the metrics."""
    return money_as_double(Inputs(spark, data_dir).orders.filter(order.is_delivered()))


def delivery_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's delivery time in minutes, as used in the metrics."""
    return Inputs(spark, data_dir).orders.select(
        "order_id",
        "order_ts",
        "delivered_ts",
        order.delivery_minutes().alias("delivery_mins"),
    )


def late_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's source late flag and the 0/1 indicator summed into the late count."""
    return Inputs(spark, data_dir).orders.select(
        "order_id", "late_delivery", order.is_late().cast("int").alias("is_late")
    )


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver rows without writing them."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(enrich_orders(inputs.orders, inputs.restaurants))


def silver_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all orders with restaurant name and cuisine, partitioned by date, and read them back."""
    return money_as_double(build_temp_silver(Inputs(spark, data_dir)).read())


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and return each partition's directory and row count."""
    return (
        build_temp_silver(Inputs(spark, data_dir))
        .layout()
        .select("folder", "dt", "row_count")
    )


def daily_restaurant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold rows from the enriched orders without writing either layer."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(
        compute_restaurant_metrics(enrich_orders(inputs.orders, inputs.restaurants))
    )


def late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's late rate with its numerator and denominator."""
    metrics = daily_restaurant_metrics(spark, data_dir)
    return metrics.select(*GOLD_KEY, "late_count", "orders_delivered", "late_rate")


def gmv_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's GMV, both unrounded and rounded to two decimal places."""
    return daily_restaurant_metrics(spark, data_dir).select(
        *GOLD_KEY, "gmv", "gmv_rounded"
    )


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five gold rows in key order as a deterministic preview."""
    return (
        daily_restaurant_metrics(spark, data_dir)
        .orderBy(*map(F.asc_nulls_last, GOLD_KEY))
        .limit(5)
    )


def gold_daily_restaurant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics per restaurant, city and day, print five rows and return the stored table."""
    return money_as_double(show_sample(build_temp_gold(Inputs(spark, data_dir)).read()))


def gold_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold and return each partition's directory and row count."""
    return (
        build_temp_gold(Inputs(spark, data_dir))
        .layout()
        .select("folder", "dt", "row_count")
    )


def gold_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold and read its files back in the published schema, without using a catalog."""
    return money_as_double(
        to_published_schema(build_temp_gold(Inputs(spark, data_dir)).read())
    )


def gold_recent_days_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold and read back the latest week without scanning the other partitions."""
    gold = build_temp_gold(Inputs(spark, data_dir))
    return money_as_double(gold.read(list_recent_days(gold)).drop("gmv_rounded"))


def daily_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active restaurants, orders, GMV and delivery time per city and day."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(
        compute_city_metrics_from_totals(
            aggregate_gold_totals(inputs.orders, inputs.restaurants)
        )
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of orders, restaurants, silver and gold."""
    inputs = Inputs(spark, data_dir)
    return full_run.count_layers(inputs.orders, inputs.restaurants)


def overwrite_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run on the earlier drops, then overwrite with the latest drop, leaving only its rows in gold."""
    inputs = Inputs(spark, data_dir)
    silver = create_temp_table(spark, "silver")
    gold = create_temp_table(spark, "gold")
    is_latest = F.col("drop_date") == inputs.orders.agg(F.max("drop_date")).first()[0]
    for predicate in (~is_latest, is_latest):
        full_run.rebuild_layers(
            inputs.orders.filter(predicate), inputs.restaurants, silver, gold
        )
    return money_as_double(gold.read().drop("gmv_rounded"))


def gold_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold, register it in the catalog and read it back through the published view."""
    return money_as_double(
        publish_to_new_database(build_temp_gold(Inputs(spark, data_dir))).read()
    )


def gold_partition_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold without its latest partition, then append it and run partition discovery.

    Return the published table's row count per day before and after.
    """
    inputs = Inputs(spark, data_dir)
    gold = create_temp_table(spark, "gold")
    metrics, stats = materialize_with_metrics(
        compute_metrics_from_orders(inputs.orders, inputs.restaurants),
        newest=F.max("dt"),
    )
    is_latest = (F.col("dt") == stats["newest"]).eqNullSafe(True)

    write_gold(metrics.filter(~is_latest), gold)
    published = publish_to_new_database(gold)
    before = materialize(
        published.read().groupBy("dt").agg(F.count("*").alias("rows_before"))
    )

    gold.append(metrics.filter(is_latest))
    published.discover_days()
    after = (
        published.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("orders_delivered").alias("total_orders"),
        )
    )
    return (
        lookup_join(after, before, ["dt"], nulls_match=True)
        .select("dt", "rows_before", "rows_after", "total_orders")
        .fillna(0, "rows_before")
    )
