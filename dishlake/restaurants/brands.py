"""Roll up restaurant listings into brands using entity resolution.

Grouping by name splits a brand across branch names, typos and renames, and merges unrelated restaurants
that share a name. Names correlate with cuisines, so a matching name and cuisine alone is weak evidence.
A brand is a connected component of listings, where two listings are linked if any of these holds:

* they have the same name (ignoring branch suffixes) and cuisine, and the name belongs to a known chain;
* they have the same name, or names one edit apart, with the same cuisine and in the same city;
* they are the same business by licence or address.

A name belongs to a chain if a listing has a branch suffix, if listings in two cities share a licence, if
several were renamed to it together, or if it appears in too many cities to be a coincidence. A rename
applies only to that listing, unless most listings with the old name adopt the same new name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.text import normalize_text
from dishlake.operators.components import (
    build_edges_by_shared_key,
    with_connected_components,
)
from dishlake.operators.edits import find_one_edit_pairs
from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import Ordering
from dishlake.operators.totals import aggregate_delivery_totals
from dishlake.restaurants.matching import build_business_edges
from dishlake.sources.scratch import materialize

# A branch suffix is a location in parentheses, or a small Arabic or Roman numeral.
_BRANCH_SUFFIX_PATTERN = (
    r"(?i)(?<=\S)(?: ++(?:\([^()]*+\)|#?\d{1,2}|ii|iii|iv)){1,2} *+\z"
)
_LABEL = ["alias", "cuisine"]
_OLD_LABEL = ["old_alias", "old_cuisine"]


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching listings by name.

    A name and cuisine found in at least ``chain_cities`` cities is a chain. Names shorter than
    ``shortest_with_typos`` characters skip fuzzy matching, because one edit usually makes a different word.
    """

    chain_cities: int = 4
    shortest_with_typos: int = 8


def rank_brands(
    orders: DataFrame,
    restaurants: DataFrame,
    changes: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Rank all brands by descending GMV, naming each after its most common current listing name.

    ``brand_id`` is the brand's minimum restaurant id. Every delivered order with a restaurant id counts
    exactly once; an id missing from both the list and the change log becomes its own unnamed brand.
    """
    sales = aggregate_delivery_totals(
        orders.dropna(subset="restaurant_id"), "restaurant_id"
    )
    totals_by_name = (
        assign_brands(restaurants, changes, thresholds)
        .join(sales, "restaurant_id", "full")
        .groupBy(F.coalesce("brand_id", "restaurant_id").alias("brand_id"), "name")
        .agg(
            F.count("*").alias("listings"),
            F.zeroifnull(F.sum("orders_delivered")).alias("orders_delivered"),
            F.zeroifnull(F.sum("gmv")).alias("gmv"),
        )
    )
    name_priority = F.when(
        F.col("name").isNotNull(), F.struct("listings", "gmv", "name")
    )
    brands = totals_by_name.groupBy("brand_id").agg(
        F.max(name_priority)["name"].alias("brand"),
        *(F.sum(name).alias(name) for name in ("listings", "orders_delivered", "gmv")),
    )
    by_gmv_desc = Ordering([], ["less", "brand_id"])
    sliced_brands = by_gmv_desc.sliced(brands.withColumn("less", -F.col("gmv")))
    return by_gmv_desc.with_running_sums(sliced_brands, place=F.lit(1)).select(
        "place", *brands.columns
    )


def assign_brands(
    restaurants: DataFrame,
    changes: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each id in the list or change log with its ``brand_id`` and latest ``name``, minus branch suffix."""
    listings = materialize(
        _propagate_majority_renames(materialize(_build_listings(restaurants, changes)))
    )
    chain_listings = materialize(
        lookup_join(listings, _find_chains(listings, thresholds), _LABEL, "left_semi")
    )
    # A branch that switched chains on its own may still be listed with the previous chain's licence.
    rebranded_ids = chain_listings.filter("moved_alone").select("restaurant_id")
    edges = (
        build_business_edges(
            lookup_join(restaurants, rebranded_ids, ["restaurant_id"], "left_anti")
        )
        .union(build_edges_by_shared_key(chain_listings, "restaurant_id", _LABEL))
        .union(build_edges_by_shared_key(listings, "restaurant_id", [*_LABEL, "city"]))
        .union(_build_typo_edges(listings, thresholds))
    )
    return with_connected_components(
        listings.select("restaurant_id", "name"), "restaurant_id", edges, "brand_id"
    )


def strip_branch_suffix(name: Column) -> Column:
    """Remove a branch suffix such as "(Old Town)" or "2" and trim surrounding spaces."""
    return F.nullif(
        F.trim(F.regexp_replace(name, _BRANCH_SUFFIX_PATTERN, "")), F.lit("")
    )


def _build_listings(restaurants: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id with its latest and earliest label: its normalized name (``alias``) and cuisine."""
    base_name = strip_branch_suffix(F.col("name"))
    records = materialize(
        restaurants.unionByName(
            changes.filter(F.col("op") != schemas.DELETE), allowMissingColumns=True
        )
        .filter(F.col("restaurant_id").isNotNull())
        .withColumns(
            {"marked": F.col("name").rlike(_BRANCH_SUFFIX_PATTERN), "name": base_name}
        )
        .withColumns(
            {name: normalize_text(name) for name in ("cuisine", "city", "licence_no")}
        )
        .withColumn("alias", normalize_text("name"))
    )
    # Impute a missing cuisine when the name has exactly one known cuisine.
    unique_cuisine = F.when(
        F.min("cuisine") == F.max("cuisine"), F.min("cuisine")
    ).alias("sole")
    records = lookup_join(
        records, records.groupBy("alias").agg(unique_cuisine), ["alias"]
    )
    records = records.withColumn("cuisine", F.coalesce("cuisine", "sole"))
    state = F.when(
        F.col("alias").isNotNull(),
        F.struct("changed_ts", "change_id", *_LABEL, "marked", "name"),
    )
    states = records.groupBy("restaurant_id").agg(
        F.max(state).alias("now"),
        F.min(state).alias("first"),
        *(F.min(name).alias(name) for name in ("city", "licence_no")),
    )
    initial_state = F.when(
        F.col("now.changed_ts").isNotNull(), F.col("first")
    ).otherwise(F.col("now"))
    old_label_cols = (
        initial_state[name].alias(old_name)
        for name, old_name in zip(_LABEL, _OLD_LABEL)
    )
    return states.select(
        "restaurant_id", "city", "licence_no", "now.*", *old_label_cols
    )


def _propagate_majority_renames(listings: DataFrame) -> DataFrame:
    """If most listings with a name adopted the same new name, apply it to those still using the old one."""
    is_renamed = F.col("alias") != F.col("old_alias")
    majority_renames = (
        listings.groupBy(*_OLD_LABEL, *_LABEL)
        .count()
        .groupBy(*_OLD_LABEL)
        .agg(
            F.max(F.when(is_renamed, F.struct("count", *_LABEL))).alias("new"),
            F.sum("count").alias("all"),
        )
        .filter((F.col("new.count") > 1) & (2 * F.col("new.count") > F.col("all")))
    )
    use_majority = (
        F.col("new").isNotNull()
        & (~is_renamed | (F.col("alias") == F.col("new.alias")))
    ).eqNullSafe(True)
    label_cols = {
        name: F.when(use_majority, F.col("new")[name]).otherwise(F.col(name))
        for name in _LABEL
    }
    joined = lookup_join(listings, majority_renames.drop("all"), _OLD_LABEL)
    rename_flags = {
        "moved_together": use_majority,
        "moved_alone": is_renamed & ~use_majority,
    }
    return joined.withColumns(rename_flags | label_cols).drop("new")


def _find_chains(listings: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Return labels identified as chains by a branch suffix, majority rename, city count or shared licence."""
    spans_cities = F.min("city") < F.max("city")
    licence_flags = (
        listings.dropna(subset="licence_no")
        .groupBy(*_LABEL, "licence_no")
        .agg(spans_cities)
    )
    meets_city_threshold = F.count_distinct("city") >= thresholds.chain_cities
    is_chain = (
        F.bool_or(F.col("marked") | F.col("moved_together")) | meets_city_threshold
    )
    label_flags = listings.groupBy(*_LABEL).agg(is_chain.alias("shown"))
    return (
        label_flags.union(licence_flags.drop("licence_no"))
        .filter("shown")
        .drop("shown")
    )


def _build_typo_edges(listings: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    candidates = (
        listings.dropna(subset=["city", *_LABEL])
        .filter(F.length("alias") >= thresholds.shortest_with_typos)
        .groupBy("city", *_LABEL)
        .agg(F.min("restaurant_id").alias("restaurant_id"))
    )
    pairs = find_one_edit_pairs(candidates, ["city", "cuisine"], "alias")
    return pairs.select("a.restaurant_id", "b.restaurant_id")
