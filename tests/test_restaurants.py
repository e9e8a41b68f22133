"""Tests for the restaurant table and brand matching. All names, addresses and licences are fictional."""

from decimal import Decimal

from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.definitions import get_sql_definition
from dishlake.restaurants import queries
from dishlake.restaurants.brands import assign_brands
from dishlake.restaurants.listing import RestaurantTable
from dishlake.sources.inputs import Inputs
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    run_sql,
)


def test_changelog_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward, awkward_dir
):
    table = RestaurantTable(spark, str(tmp_path / "list"))
    table.create(awkward.restaurants, buckets=3)
    changes_df = awkward.restaurant_changes
    is_newer = F.dayofmonth("changed_ts") > 4
    for batch_df in (
        changes_df.filter(is_newer),
        changes_df.filter(~is_newer),
        changes_df,
    ):
        table.merge(batch_df)
    assert_matches_sql(
        table.read(), get_sql_definition("restaurant_list_upsert"), awkward_dir
    )


def test_stale_upsert_does_not_restore_deleted_restaurant(spark, tmp_path):
    table = RestaurantTable(spark, str(tmp_path / "list"))
    table.create(make_df(spark, schemas.RESTAURANTS, [(1, "Spice Hut")]))
    for change in [
        (2, at("2026-03-02"), "DELETE", 1),
        (1, at("2026-03-01"), "UPSERT", 1, "Old"),
    ]:
        table.merge(make_df(spark, schemas.RESTAURANT_CHANGES, [change]))
    assert table.read().isEmpty()


def test_brands_group_branches_typos_and_renames_but_not_unrelated_name_matches(
    spark, tmp_path
):
    restaurants = [
        (1, "Golden Wok House", "Noodles", "Pune"),
        (1, "Golden Wok House", "Noodles", "Pune"),
        (2, "Golden Wok House (Goa)", " noodles", "Goa"),
        (3, "GOLDEN WOK  HOUSE 2", "Noodles", "Pune"),
        (4, "Golden Wok Hoose", "Noodles", "Pune"),
        (5, "Silver Spoon", "Noodles", "Goa"),
        (6, "Golden Wok House", "Pizza", "Pune"),
        (7, "Golden Wok Mouse", "Noodles", "Delhi"),
        (8, "Ember Yard", "Grill", "Goa", None, "L-1"),
        (9, None, None, None, None, "l-1"),
        (10, "Ember Yard (Pune)", None, "Pune"),
        (None, "Ember Yard", "Grill", "Pune"),
    ]
    orders = [
        {"restaurant_id": n, "status": "DELIVERED", "order_value": Decimal(n or 1_000)}
        for n in (*range(1, 12), None)
    ]
    rename = (1, at("2026-03-01"), "UPSERT", 5, "Golden Wok House", "Noodles")
    data_dir = write_tables(
        tmp_path,
        food_orders=orders,
        restaurants=restaurants,
        restaurant_changes=[rename],
    )
    assert_same_rows(
        queries.restaurant_brand_rollup(spark, data_dir),
        [
            (1, 8, "Ember Yard", 3, 3, 27.0),
            (2, 1, "Golden Wok House", 5, 5, 15.0),
            (3, 11, None, 1, 1, 11.0),
            (4, 7, "Golden Wok Mouse", 1, 1, 7.0),
            (5, 6, "Golden Wok House", 1, 1, 6.0),
        ],
    )


def test_name_match_requires_evidence_and_rename_reassigns_only_affected_listings(
    spark,
):
    def make_chain(first_id, name_template, cities, licence=None):
        branches = enumerate(cities, first_id)
        return [
            (restaurant_id, name_template.format(city), "Grill", city, None, licence)
            for restaurant_id, city in branches
        ]

    restaurants = [
        *make_chain(10, "Smoke Corner", "AB"),
        *make_chain(20, "Red Coal ({})", "ABC", "L-2"),
        *make_chain(30, "Blue Flame", "DE", "L-3"),
        *make_chain(40, "Old Skewer", "FGH"),
        *make_chain(50, "Wide Grill", "ABCD"),
        *make_chain(60, "Tao", "A") + make_chain(61, "Tai", "A"),
    ]
    renames = [
        (n, at("2026-03-01"), "UPSERT", n, "New Skewer", "Grill") for n in (40, 41)
    ]
    renames += [(1, at("2026-03-01"), "UPSERT", 22, "Blue Flame", "Grill")]
    assignments_df = assign_brands(
        make_df(spark, schemas.RESTAURANTS, restaurants),
        make_df(spark, schemas.RESTAURANT_CHANGES, renames),
    )
    brands_df = assignments_df.groupBy("brand_id").agg(
        F.sort_array(F.collect_list("restaurant_id"))
    )
    expected = [
        [10],
        [11],
        [20, 21],
        [22, 30, 31],
        [40, 41, 42],
        [50, 51, 52, 53],
        [60],
        [61],
    ]
    assert sorted(ids for _, ids in collect_rows(brands_df)) == expected


def test_each_large_chain_in_sample_data_maps_to_one_brand(spark, large_dir):
    inputs = Inputs(spark, large_dir)
    unchanged_df = inputs.restaurants.join(
        inputs.restaurant_changes, "restaurant_id", "left_anti"
    )
    assignments_df = assign_brands(inputs.restaurants, inputs.restaurant_changes).drop(
        "name"
    )
    branded_df = unchanged_df.dropna(subset=["name", "cuisine"]).join(
        assignments_df, "restaurant_id"
    )
    by_name_and_cuisine = branded_df.groupBy("name", "cuisine")
    group_counts = collect_rows(
        by_name_and_cuisine.agg(
            F.count_distinct("restaurant_id"), F.count_distinct("brand_id")
        )
    )
    assert {
        brand_count
        for *_, listing_count, brand_count in group_counts
        if listing_count >= 4
    } == {1}


def test_brand_rollup_counts_each_delivery_once(spark, awkward_dir):
    brands_df = queries.restaurant_brand_rollup(spark, awkward_dir)
    expected_sql = """SELECT count(*), sum(order_value)::DOUBLE FROM food_orders
                  WHERE status = 'DELIVERED' AND restaurant_id IS NOT NULL"""
    assert_same_rows(
        brands_df.agg(F.sum("orders_delivered"), F.sum("gmv")),
        run_sql(expected_sql, awkward_dir),
    )
