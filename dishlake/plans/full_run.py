"""End-to-end batch pipeline, from CSV files to the silver and gold tables."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dishlake.plans import bronze
from dishlake.plans.bronze import Columns
from dishlake.plans.gold import (
    DEFAULT_RULES,
    Rules,
    assign_rules,
    build_gold,
    aggregate_gold_totals,
    refresh_days,
    show_sample,
)
from dishlake.plans.ledger import DropLedger
from dishlake.plans.silver import build_silver, enrich_orders
from dishlake.session import run_concurrently
from dishlake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Input and output locations of a run. Each is a path or a URI such as ``s3a://bucket/folder``."""

    orders: str
    restaurants: str
    silver: str
    gold: str


@dataclass(frozen=True)
class RunResult:
    """The stored gold rows, and the row counts of orders, restaurants, silver and gold."""

    gold: DataFrame
    row_counts: dict[str, int]


def run(
    spark: SparkSession,
    locations: Locations,
    rules: Rules = DEFAULT_RULES,
    *,
    columns: Columns = Columns.DECLARED,
    keep_other_days: bool = False,
) -> RunResult:
    """Read both CSV inputs and overwrite silver and gold (only affected days if ``keep_other_days``).

    The run does not depend on earlier output, so it is idempotent, even after a partial failure.
    Orders are read and counted in a single pass. The caller is responsible for stopping the session.
    """
    try:
        restaurant_column_mode = Columns.DECLARED if columns == Columns.ALL else columns
        orders, restaurants = run_concurrently(
            spark,
            lambda: bronze.load_orders(spark, locations.orders, columns),
            lambda: bronze.load_restaurants(
                spark, locations.restaurants, restaurant_column_mode
            ).parsed_once(),
        )
        silver = PartitionedTable(spark, locations.silver)
        gold = PartitionedTable(spark, locations.gold)
        observation = Observation()
        observed_orders = orders.rows.observe(
            observation, F.count("*").alias("orders")
        ).drop("file_path")
        rebuild = rebuild_days if keep_other_days else rebuild_layers
        written_counts = rebuild(
            observed_orders, restaurants.rows, silver, gold, rules, one_pass=True
        )
        # Empty silver implies no orders, and Spark prunes the observation from an empty plan.
        order_count = observation.get["orders"] if written_counts["silver"] else 0
        counts = {
            "orders": order_count,
            "restaurants": restaurants.row_count,
            **written_counts,
        }
        DropLedger(silver).record_files(orders)
        log.info("run complete, rows per layer: %s", counts)
        return RunResult(show_sample(gold.read()), counts)
    except Exception:
        log.exception("run failed: %s", locations)
        raise


def rebuild_layers(
    orders: DataFrame,
    restaurants: DataFrame,
    silver: PartitionedTable,
    gold: PartitionedTable,
    rules: Rules = DEFAULT_RULES,
    *,
    one_pass: bool = False,
) -> dict[str, int]:
    """Fully overwrite silver and gold and return their row counts.

    Gold is built from the stored silver table, so the orders are parsed and joined only once.
    """
    return {
        "silver": build_silver(orders, restaurants, silver, one_pass=one_pass),
        "gold": build_gold(silver, gold, rules),
    }


def rebuild_days(
    orders: DataFrame,
    restaurants: DataFrame,
    silver: PartitionedTable,
    gold: PartitionedTable,
    rules: Rules = DEFAULT_RULES,
    *,
    one_pass: bool = False,
) -> dict[str, int]:
    """Overwrite only the date partitions present in ``orders`` and return the row counts written.

    ``orders`` must be complete for those dates: a single late-arriving row would overwrite its entire
    partition. Use :class:`dishlake.maintenance.drops.DropLoader` for regular drops.
    """
    write_result = silver.replace(
        [], enrich_orders(orders, restaurants, one_pass=one_pass)
    )
    assign_rules(gold, write_result.partitions, rules)
    return {
        "silver": write_result.rows,
        "gold": refresh_days(silver, gold, write_result.partitions, rules),
    }


def count_layers(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the expected (layer, row_count) rows for these inputs, without building silver."""
    listing_counts = restaurants.groupBy("restaurant_id").agg(
        F.count("*").alias("listings")
    )
    counts_by_id = (
        orders.groupBy("restaurant_id")
        .count()
        .join(listing_counts, "restaurant_id", "left")
    )
    layer_counts = {
        "orders": orders.agg(F.count("*")),
        "restaurants": restaurants.agg(F.count("*")),
        "silver": counts_by_id.agg(
            F.sum(F.col("count") * F.coalesce("listings", F.lit(1)))
        ),
        "gold": aggregate_gold_totals(orders, restaurants).agg(F.count("*")),
    }
    labeled_counts = (
        count_df.select(F.lit(layer), "*") for layer, count_df in layer_counts.items()
    )
    return reduce(DataFrame.union, labeled_counts).toDF("layer", "row_count").fillna(0)
