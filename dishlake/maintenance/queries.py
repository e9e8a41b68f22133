"""Entry points that run the maintenance jobs on a directory of input tables.

Each job first writes the tables it maintains to a new folder under the checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.numbers import money_as_double
from dishlake.functions.orders import LATE_AFTER_MINS
from dishlake.maintenance.backfill import backfill_days
from dishlake.maintenance.cleaned_run import CleanedRun
from dishlake.maintenance.compaction import compact
from dishlake.maintenance.corrections import merge_corrections, compute_restatement
from dishlake.maintenance.dedup import deduplicate
from dishlake.maintenance.drops import DropLoader
from dishlake.maintenance.star_export import export_star_schema
from dishlake.operators.dealing import repartition_by_group
from dishlake.operators.joins import lookup_join
from dishlake.plans import bronze
from dishlake.plans.gold import Rules, list_recent_days
from dishlake.plans.ledger import collect_drop_dates
from dishlake.plans.silver import enrich_orders, unpivot_undeclared_columns
from dishlake.plans.workspace import (
    create_temp_table,
    restore_temp_csv,
    build_temp_gold,
    build_temp_silver,
)
from dishlake.sources.csv_files import CsvFiles
from dishlake.sources.csv_names import explode_headers
from dishlake.sources.inputs import Inputs
from dishlake.sources.line_archive import with_archived_paths
from dishlake.sources.scratch import materialize, new_output_path

_ORDERS_PER_APPEND_TASK = 1_000_000


def incremental_drop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then the last three drops one at a time, replay the last, and return gold."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders
    restaurants = inputs.restaurants
    loader = DropLoader(
        create_temp_table(spark, "silver"), create_temp_table(spark, "gold")
    )
    latest_drops = collect_drop_dates(orders)[-3:]
    loader.load_history(
        orders.filter(~F.col("drop_date").isin(latest_drops)), restaurants
    )
    for drop_date in latest_drops + latest_drops[-1:]:
        loader.load(orders, restaurants, [drop_date])
    return money_as_double(loader.gold.read().drop("gmv_rounded"))


def gold_days_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest week of gold with lateness based on delivery duration, and return the full table."""
    inputs = Inputs(spark, data_dir)
    gold = build_temp_gold(inputs)
    if recent_days := list_recent_days(gold):
        rules = Rules(late_after_mins=LATE_AFTER_MINS)
        backfill_days(
            inputs.orders,
            inputs.restaurants,
            gold,
            recent_days[0],
            recent_days[-1],
            rules,
        )
    return money_as_double(gold.read().drop("gmv_rounded"))


def order_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order corrections log into the silver table and return its rows."""
    inputs = Inputs(spark, data_dir)
    silver = build_temp_silver(inputs)
    merge_corrections(inputs.corrections, inputs.restaurants, silver)
    columns = [*schemas.ORDER_STATE, "dt", "restaurant_name", "cuisine", "corrected"]
    return money_as_double(silver.read().select(*columns).fillna(False, "corrected"))


def metrics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after values of the restaurant-day metrics that the corrections change."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(compute_restatement(inputs.orders, inputs.corrections))


def orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the latest version of each order and return the written rows."""
    target = create_temp_table(spark, "orders")
    deduplicate(
        Inputs(spark, data_dir).orders, target, new_output_path(spark, "unidentified")
    )
    return money_as_double(target.read().drop("dt"))


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with separate files per drop to simulate daily appends, then compact it.

    Returns each partition's final row count and total order value, and its file count before and after.
    """
    inputs = Inputs(spark, data_dir)
    silver = create_temp_table(spark, "silver")
    drop_date = F.col("drop_date").cast("string")
    tasks_per_drop = inputs.orders.groupBy(drop_date).agg(
        F.ceil(F.count("*") / _ORDERS_PER_APPEND_TASK)
    )
    silver.append(
        enrich_orders(inputs.orders, inputs.restaurants),
        arrange=lambda df: repartition_by_group(
            df, drop_date, dict(tasks_per_drop.collect())
        ),
    )
    stats_before = materialize(
        silver.layout().select("dt", F.col("files").alias("files_before"))
    )

    compact(silver)
    per_file = silver.read().groupBy("dt", "_metadata.file_path")
    stats_after = (
        per_file.agg(F.count("*").alias("rows"), F.sum("order_value").alias("value"))
        .groupBy("dt")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("value").alias("total_value"),
            F.count("*").alias("files_after"),
        )
    )
    partition_stats = lookup_join(stats_after, stats_before, ["dt"], nulls_match=True)
    return money_as_double(
        partition_stats.select(
            "dt", "row_count", "total_value", "files_before", "files_after"
        )
    )


def warehouse_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the restaurant dimension and daily facts, and return the facts joined to the dimension."""
    inputs = Inputs(spark, data_dir)
    dimension, facts = export_star_schema(
        inputs.orders, inputs.restaurants, new_output_path(spark, "star")
    )
    columns = ["dt", "restaurant_key", "city", "restaurant_id", "name", "cuisine"]
    joined = lookup_join(facts, dimension, ["restaurant_key"])
    return money_as_double(
        joined.select(*columns, "orders_delivered", "gmv", "late_count")
    )


def cleaned_layers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with deduplication, corrections, validation and point-in-time enrichment, and return gold."""
    inputs = Inputs(spark, data_dir)
    job = CleanedRun(
        create_temp_table(spark, "silver"),
        create_temp_table(spark, "gold"),
        new_output_path(spark, "quarantine"),
    )
    result = job.run(
        inputs.orders, inputs.corrections, inputs.restaurants, inputs.restaurant_changes
    )
    return money_as_double(result.gold.drop("gmv_rounded"))


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files that have only declared columns, then load the rest with schema evolution.

    Returns the silver rows with the undeclared columns unpivoted to one row per value.
    """
    inputs = Inputs(spark, data_dir)
    silver = create_temp_table(spark, "silver")
    restaurants = (
        bronze.load_restaurants(spark, restore_temp_csv(inputs.restaurant_lines))
        .parsed_once()
        .rows
    )
    empty_orders = spark.createDataFrame(
        [], schemas.to_ddl({"file_path": "string", **schemas.ORDERS_WITH_DROP_DATE})
    )
    silver.declare(enrich_orders(empty_orders, restaurants, one_pass=True).schema)

    csv_dir = restore_temp_csv(inputs.order_lines)
    loader = DropLoader(silver)
    undeclared = explode_headers(CsvFiles.open(spark, csv_dir)).filter(
        ~F.col("name").isin("", *schemas.ORDERS)
    )
    conforming_files = loader.new_files(csv_dir).join(
        undeclared, "file_path", "left_anti"
    )
    loader.load_files(conforming_files, restaurants, bronze.Columns.ALL)
    loader.load_files(loader.new_files(csv_dir), restaurants, bronze.Columns.ALL)
    unpivoted = unpivot_undeclared_columns(silver).drop("drop_date")
    return money_as_double(with_archived_paths(unpivoted, inputs.order_lines))
