import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from dishlake.llm import linking, near_dedup
from dishlake.llm.bag_minhash import Bags
from tests.llm.corpus import documents, id_order, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows


def bag(text, shingle_size=5):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    )


def jaccard_similarity(left, right):
    intersection = sum(min(count, right[shingle]) for shingle, count in left.items())
    return intersection / (left.total() + right.total() - intersection)


def brute_force(rows):
    rows = sorted(rows, key=lambda row: id_order(row[0]))
    bags, cluster_ids = [bag(row[1]) for row in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if jaccard_similarity(*sorted([bags[a], bags[b]], key=len)) >= 0.8:
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (rows[n][0], rows[root][0], cluster_ids.count(root), n == root)
        for n, root in enumerate(cluster_ids)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "one, other",
    [
        ({"a": 1}, {"a": 2}),
        ({"a": 3, "b": 1}, {"a": 4, "c": 1}),
        ({"a": 5000, "b": 37}, {"a": 4100, "b": 900, "c": 1}),
        (
            {f"w{n}": 1 + n % 7 for n in range(300)},
            {f"w{n}": 1 + n % 5 for n in range(50, 350)},
        ),
    ],
)
def test_minhash_estimates_weighted_jaccard_similarity(one, other):
    texts = pa.array(
        [" ".join(Counter(weights).elements()) for weights in (one, other)]
    )
    left_sig, right_sig = Bags.of(texts, 1).signatures(20_000)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        jaccard_similarity(Counter(one), Counter(other)), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 50), "", "a " * 500, generate_text(2, 3000)]
    batched = Bags.of(pa.array(texts), 5).signatures(125)
    unbatched = [Bags.of(pa.array([text]), 5).signatures(125) for text in texts]
    assert np.array_equal(batched, np.vstack(unbatched))


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 2_000)
    base_text = generate_text(10, 200)
    passage = generate_text(11, 80)
    chain = [generate_text(12, 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 4))
    texts = [
        apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(60)
    ] + chain
    texts += [f"{passage} {generate_text(100 + n, 4 + n)}" for n in range(40)]
    texts += [
        "spam " * 100,
        "SPAM " * 110,
        "spam " * 300,
        "two words",
        "Two  words",
        "two other words",
    ]
    rows = generate_edge_case_rows() + list(enumerate(texts, 100))
    assert_same_rows(
        near_dedup.find_near_duplicates(documents(spark, rows)), brute_force(rows)
    )


@pytest.mark.parametrize("links_per_block", [1_000, 40])
def test_finds_connected_components_within_and_across_blocks(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr(linking, "LINKS_PER_BLOCK", links_per_block)
    chains = [
        random.Random(start).sample(range(start, start + 30), 30) for start in (0, 30)
    ]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in pairwise(chain)], "a long, b long"
    )
    components_df = linking.with_connected_component(
        spark.range(61), "id", edges_df, "least"
    )
    assert_same_rows(components_df, [(node, node // 30 * 30) for node in range(61)])


def test_similarity_threshold_is_inclusive():
    assert near_dedup.SimilarityConfig().reached(
        12, 12, 15
    ) and not near_dedup.SimilarityConfig().reached(79, 79, 99)
