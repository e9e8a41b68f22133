"""Entry points for running the restaurant jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from dishlake.functions.numbers import money_as_double
from dishlake.restaurants import audits, brands, history, matching
from dishlake.restaurants.listing import RestaurantTable
from dishlake.sources.inputs import Inputs
from dishlake.sources.scratch import new_output_path, store


def restaurant_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the restaurant table, merge in the change log, and return the current row per restaurant."""
    inputs = Inputs(spark, data_dir)
    table = RestaurantTable(spark, new_output_path(spark, "restaurants"))
    table.create(inputs.restaurants)
    table.merge(inputs.restaurant_changes)
    return table.read()


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each restaurant's name and cuisine history with validity periods (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    versions = history.versions(inputs.restaurants, inputs.restaurant_changes)
    return store(versions, new_output_path(spark, "history"))


def orders_enriched_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its restaurant's name and cuisine as of order time."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders.select("order_id", "restaurant_id", "order_ts")
    return history.enrich_as_of(orders, inputs.restaurants, inputs.restaurant_changes)


def restaurant_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, unmatched or duplicate restaurant ids in the enrichment join, with the affected GMV."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(audits.audit_join_keys(inputs.orders, inputs.restaurants))


def idle_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurants with no deliveries in the last two weeks, including those that never delivered."""
    inputs = Inputs(spark, data_dir)
    return audits.find_idle_restaurants(inputs.orders, inputs.restaurants)


def restaurant_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names in the same city that are one edit apart, which can split a business in reports."""
    return matching.find_similar_names(Inputs(spark, data_dir).restaurants)


def restaurant_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into businesses by licence or address, with each business's GMV."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(
        matching.find_duplicate_groups(inputs.orders, inputs.restaurants)
    )


def restaurant_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by GMV, merging branch names, typos and renames but not unrelated same-name restaurants."""
    inputs = Inputs(spark, data_dir)
    ranking = brands.rank_brands(
        inputs.orders, inputs.restaurants, inputs.restaurant_changes
    )
    return money_as_double(ranking)
