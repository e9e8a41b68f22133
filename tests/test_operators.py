"""Tests comparing skew-safe operators with built-in or brute-force equivalents, including large-data paths."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dishlake.operators import asof, joins, ordered
from dishlake.operators.components import (
    build_edges_by_shared_key,
    with_connected_components,
)
from dishlake.operators.edits import find_one_edit_pairs
from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import SLICE, Ordering
from dishlake.operators.ridge import TwoWayRidge
from dishlake.operators.sizes import fits_broadcast
from dishlake.session import default_settings
from tests.support import assert_same_rows, make_df, rows_moved, collect_rows


def make_bigint_df(spark, columns, rows):
    return make_df(spark, dict.fromkeys(columns.split(), "bigint"), rows)


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 7)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, no_broadcast, monkeypatch, how, nulls_match
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    keys = [1] * 60 + [None] * 30 + [9] * 30 + [2, 3, 3, 4]
    facts_df = make_bigint_df(
        spark, "k v", [(key, n % 40) for n, key in enumerate(keys)]
    )
    lookup_df = make_bigint_df(
        spark, "k w", [(1, 10), (1, 11), (1, 11), (3, 30), (5, 50), (None, 0)]
    )

    renamed_lookup_df = lookup_df.withColumnRenamed("k", "j")
    join_condition = (
        F.col("k").eqNullSafe(F.col("j")) if nulls_match else F.col("k") == F.col("j")
    )
    salted_df = lookup_join(facts_df, lookup_df, ["k"], how, nulls_match=nulls_match)
    assert_same_rows(
        salted_df, facts_df.join(renamed_lookup_df, join_condition, how).drop("j")
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    facts_df = spark.range(30_000).withColumn("k", F.greatest("id", F.lit(10_000)))
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("k"), F.col("id").alias("w")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(facts_df, lookup_df, ["k"])
        partition_sizes = collect_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("w"))
        )
    assert max(size for _, size in partition_sizes) < 5_000


def test_precomputed_key_counts_distribute_hot_key_without_scanning_facts(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    facts_df = spark.range(30_000).withColumn("k", F.lit(1).cast("bigint"))
    changelog_df = make_bigint_df(spark, "k since v", [(1, None, 7)])
    key_counts_df = make_bigint_df(spark, "k count", [(1, 30_000)])
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with rows_moved(spark) as metrics:
            joined_df = asof.as_of_join(
                facts_df, changelog_df, ["k"], "id", "since", key_counts=key_counts_df
            )
        partition_sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).agg(F.count("v"))
            )
        ]
    assert metrics["read"] < 100
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_500


def test_fits_broadcast_accepts_only_small_dataframes(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("natural", [False, True])
def test_sliced_scans_match_window_functions(spark, tiny_slices, keys, natural):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1] * 5 + [2, 3, None]),
            time,
            rng.choice([None, None, rng.randrange(-9, 9)]),
        )
        for time in [None, *rng.sample(range(1_000), 200)]
    ]
    df = make_bigint_df(spark, "k t v", rows)
    ordering = Ordering(keys, ["t"])
    sliced_df = ordering.sliced(df, by=F.floor(F.col("t") / 50) if natural else None)

    window_spec = Window.partitionBy(*keys).orderBy("t")
    for actual_df, expected_expr in [
        (ordering.with_running_sums(sliced_df, x=F.col("v")), F.sum("v")),
        (ordering.with_latest(sliced_df, "x", "v"), F.last("v", ignorenulls=True)),
        (ordering.with_previous(sliced_df, "x", "v"), F.lag(F.struct("t", "v"))),
        (ordering.with_next(sliced_df, "x", "v"), F.lead(F.struct("t", "v"))),
    ]:
        assert_same_rows(
            actual_df.drop(SLICE), df.select("*", expected_expr.over(window_spec))
        )


def test_slice_size_is_bounded_when_all_sort_keys_tie(spark, tiny_slices):
    sliced_df = Ordering(["k"], ["t"]).sliced(
        make_bigint_df(spark, "k t", [(1, 1)] * 200)
    )
    assert sliced_df.count() == 200
    assert ordered.get_max_group_size(sliced_df, [SLICE]) <= 7


@pytest.mark.parametrize("longest_joined", [0, 1_000])
def test_as_of_join_matches_brute_force_lookup(
    spark, tiny_slices, monkeypatch, longest_joined
):
    monkeypatch.setattr(asof, "LONGEST_JOINED_LOG", longest_joined)
    rng = random.Random(3)
    times = [None, *range(40)]
    changelog = [
        (k, t, rng.choice([None, 1, 2]))
        for k, t in rng.sample(list(product([1, 2, 3], times)), 70)
    ]
    facts = [
        (rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(times)) for _ in range(300)
    ]

    def get_value_as_of(key, time):
        candidates = [
            (times.index(t), v)
            for k, t, v in changelog
            if k == key and times.index(t) <= times.index(time)
        ]
        return max(candidates)[1] if candidates else None

    join_inputs = make_bigint_df(spark, "k t", facts), make_bigint_df(
        spark, "k since v", changelog
    )
    joined_df = asof.as_of_join(*join_inputs, ["k"], "t", "since")
    assert_same_rows(
        joined_df, [(key, time, get_value_as_of(key, time)) for key, time in facts]
    )


def test_connected_components_handle_long_paths_stars_and_cycles(spark):
    ids = random.Random(4).sample(range(-2_000, 2_000), 900)
    path = ids[:600]
    star = ids[600:850]
    cycle = ids[850:890]
    isolated = ids[890:]
    edges = [*zip(path, path[1:]), *((max(star), node) for node in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated[0], isolated[0]),
        (isolated[1], None),
        edges[0],
    ]

    nodes_df = make_bigint_df(spark, "id", [(node,) for node in ids])
    components_df = with_connected_components(
        nodes_df, "id", make_bigint_df(spark, "a b", edges), "component"
    )
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
    ]
    assert_same_rows(components_df, expected + [(node, node) for node in isolated])


def test_shared_key_produces_one_edge_per_row_not_per_pair(spark):
    df = make_bigint_df(
        spark,
        "id k",
        [(n, 1) for n in range(500)] + [(600, None), (601, None), (602, 2)],
    )
    assert_same_rows(
        build_edges_by_shared_key(df, "id", ["k"]), [(n, 0) for n in range(500)]
    )


def is_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_one_edit_pairs_match_brute_force_comparison(spark):
    rng = random.Random(5)
    texts = {"".join(rng.choices("ab😀\u0301", k=rng.randrange(6))) for _ in range(300)}
    long_text = "".join(rng.choices("abc", k=1_500))
    texts |= {
        long_text,
        long_text[:-1],
        long_text[:1_400] + "z" + long_text[1_401:],
        "zz" + long_text,
    }
    rows = [
        (key, text)
        for text in sorted(texts)
        for key in (1, 2)
        if len(text) > 9 or rng.random() < 0.7
    ]

    pairs_df = find_one_edit_pairs(
        make_df(spark, {"k": "int", "text": "string"}, rows), ["k"], "text"
    )
    expected = [
        (key_a, a, b)
        for (key_a, a), (key_b, b) in combinations(rows, 2)
        if key_a == key_b and is_one_edit(a, b)
    ]
    assert_same_rows(
        pairs_df.selectExpr("a.k", "a.text AS one", "b.text AS other"), expected
    )


def test_one_edit_pairs_handle_long_strings_without_quadratic_cost(spark):
    long_text = "".join(random.Random(7).choices("abcé", k=200_000))
    texts_df = make_df(
        spark,
        {"text": "string"},
        [(long_text,), (long_text[:150_000] + long_text[150_001:],)],
    )
    assert find_one_edit_pairs(texts_df, [], "text").count() == 1


def test_two_way_ridge_matches_dense_solution(spark):
    rng = np.random.default_rng(6)
    factor_a = rng.integers(12, size=600)
    factor_b = rng.integers(5, size=600)
    targets = rng.normal(size=600) + factor_a - factor_b
    design_matrix = np.hstack([np.eye(12)[factor_a], np.eye(5)[factor_b]])
    dense_solution = np.linalg.solve(
        design_matrix.T @ design_matrix + 3 * np.eye(17), design_matrix.T @ targets
    )

    rows = zip(factor_a.tolist(), factor_b.tolist(), targets.tolist())
    observations_df = make_df(spark, {"a": "int", "b": "int", "y": "double"}, rows)
    cell_stats_df = observations_df.groupBy("a", "b").agg(
        F.count("*").alias("count"), F.sum("y").alias("total")
    )
    effects_df = (
        TwoWayRidge(["a"], ["b"], penalty=3)
        .first_effects(cell_stats_df)
        .select("a", "effect")
    )
    assert_same_rows(
        effects_df, list(enumerate(dense_solution[:12].tolist())), tolerance=1e-7
    )
