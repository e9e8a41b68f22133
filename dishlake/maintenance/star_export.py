"""Export the daily metrics as a star schema for loading into a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.errors import ReconciliationError
from dishlake.functions.orders import order_day
from dishlake.operators.ordered import Ordering
from dishlake.operators.totals import aggregate_delivery_totals, roll_up
from dishlake.restaurants.listing import deduplicate_restaurants
from dishlake.sources.partitioned import PartitionedTable
from dishlake.sources.scratch import store

UNKNOWN_MEMBER_KEY = 0


def build_restaurant_dimension(restaurants: DataFrame) -> DataFrame:
    """Build one row per restaurant, with surrogate keys from 1 in id order, plus the unknown member (key 0)."""
    id_ordering = Ordering([], ["restaurant_id"])
    members = id_ordering.sliced(deduplicate_restaurants(restaurants))
    members = id_ordering.with_running_sums(members, restaurant_key=F.lit(1))
    unknown_member = restaurants.sparkSession.sql(
        f"SELECT {UNKNOWN_MEMBER_KEY}L AS restaurant_key"
    )
    return members.select(
        "restaurant_key", "restaurant_id", "name", "cuisine"
    ).unionByName(unknown_member, allowMissingColumns=True)


def build_daily_facts(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate delivered orders, GMV and late orders per day, ``restaurant_key`` and city."""
    totals = aggregate_delivery_totals(orders, order_day(), "restaurant_id", "city")
    key_lookup = dimension.select("restaurant_id", "restaurant_key")
    keyed_totals = totals.join(key_lookup, "restaurant_id", "left").fillna(
        UNKNOWN_MEMBER_KEY, "restaurant_key"
    )
    grain = ("dt", "restaurant_key", "city")
    return roll_up(keyed_totals, *grain).select(
        *grain, "orders_delivered", "gmv", "late_count"
    )


def export_star_schema(
    orders: DataFrame, restaurants: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``dim_restaurant`` and ``fact_daily_sales`` to ``output_dir`` and return both as written."""
    dimension = store(
        build_restaurant_dimension(restaurants), f"{output_dir}/dim_restaurant"
    )
    fact_table = PartitionedTable(orders.sparkSession, f"{output_dir}/fact_daily_sales")
    fact_table.overwrite(build_daily_facts(orders, dimension))
    facts = fact_table.read()
    check_referential_integrity(facts, dimension)
    return dimension, facts


def check_referential_integrity(facts: DataFrame, dimension: DataFrame) -> None:
    """Raise ``ReconciliationError`` if a fact references a key that is missing from the dimension."""
    fact_keys = facts.select("restaurant_key").distinct()
    orphan_count = fact_keys.join(dimension, "restaurant_key", "left_anti").count()
    if orphan_count:
        raise ReconciliationError(
            f"{orphan_count} restaurant keys of the facts are not in the dimension"
        )
