"""Temporary tables and databases for the predefined queries, which must not modify existing data."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dishlake.plans.gold import compute_metrics_from_orders, write_gold
from dishlake.plans.publish import PublishedGold
from dishlake.plans.silver import build_silver
from dishlake.sources.inputs import Inputs
from dishlake.sources.line_archive import restore_files
from dishlake.sources.partitioned import PartitionedTable
from dishlake.sources.scratch import new_output_path, create_scratch_folder


def create_temp_table(spark: SparkSession, label: str) -> PartitionedTable:
    """Return a date-partitioned table at an unused path on shared storage."""
    return PartitionedTable(spark, new_output_path(spark, label))


def restore_temp_csv(lines: DataFrame) -> str:
    """Restore the archived ``lines`` as CSV files in a directory that lasts until the application exits."""
    return restore_files(lines, f"{create_scratch_folder(lines.sparkSession)}/csv")


def build_temp_silver(inputs: Inputs) -> PartitionedTable:
    """Build a temporary silver table from all orders."""
    silver = create_temp_table(inputs.spark, "silver")
    build_silver(inputs.orders, inputs.restaurants, silver)
    return silver


def build_temp_gold(inputs: Inputs) -> PartitionedTable:
    """Build a temporary gold table from all orders."""
    gold = create_temp_table(inputs.spark, "gold")
    write_gold(compute_metrics_from_orders(inputs.orders, inputs.restaurants), gold)
    return gold


def publish_to_new_database(gold: PartitionedTable) -> PublishedGold:
    """Publish ``gold`` in a new, uniquely named database."""
    published = PublishedGold(gold, f"delivery_{uuid4().hex[:12]}")
    return published.declare(new_output_path(gold.spark, "database"))
