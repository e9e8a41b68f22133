"""Match listings that belong to the same business despite different ids or names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.text import normalize_text
from dishlake.operators.components import (
    build_edges_by_shared_key,
    with_connected_components,
)
from dishlake.operators.edits import find_one_edit_pairs
from dishlake.operators.joins import lookup_join
from dishlake.operators.totals import aggregate_delivery_totals
from dishlake.sources.scratch import materialize


def find_similar_names(restaurants: DataFrame) -> DataFrame:
    """Return pairs of normalized names in the same city that are one edit apart, with their listing counts."""
    name_counts = (
        restaurants.select(
            "restaurant_id",
            normalize_text("city").alias("city"),
            normalize_text("name").alias("name"),
        )
        .dropna()
        .groupBy("city", "name")
        .agg(F.count_distinct("restaurant_id").alias("listings"))
    )
    return find_one_edit_pairs(name_counts, ["city"], "name").select(
        "a.city",
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("a.listings").alias("listings_a"),
        F.col("b.listings").alias("listings_b"),
    )


def build_business_edges(restaurants: DataFrame) -> DataFrame:
    """Build edges (id pairs) connecting all listings with the same licence, or the same city and address."""
    normalized = restaurants.select(
        "restaurant_id",
        *(
            normalize_text(name).alias(name)
            for name in ("licence_no", "city", "address")
        )
    )
    return build_edges_by_shared_key(normalized, "restaurant_id", ["licence_no"]).union(
        build_edges_by_shared_key(normalized, "restaurant_id", ["city", "address"])
    )


def find_duplicate_groups(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Group listed ids into businesses using the connected components of :func:`build_business_edges`.

    ``group_id`` is the minimum id in the business and ``group_gmv`` is the total GMV of its ids.
    """
    sales = aggregate_delivery_totals(orders, "restaurant_id").select(
        "restaurant_id", "gmv"
    )
    vertices = (
        restaurants.select("restaurant_id")
        .dropna()
        .distinct()
        .join(sales, "restaurant_id", "left")
    )
    members = materialize(
        with_connected_components(
            vertices, "restaurant_id", build_business_edges(restaurants), "group_id"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.zeroifnull(F.sum("gmv")).alias("group_gmv")
    )
    return lookup_join(
        members.select("restaurant_id", "group_id"), groups, ["group_id"]
    )
