import random

import pytest
from pyspark.sql import functions as F

from dishlake.llm import hamming_search
from tests.support import assert_same_rows, collect_rows


def brute_force(codes, queries, k):
    def decode_valid_rows(rows):
        return {
            (i, int.from_bytes(code, "little"))
            for i, code in rows
            if i is not None and code is not None
        }

    neighbours = []
    for query_id, query in decode_valid_rows(queries):
        distances = sorted(
            ((query ^ code).bit_count(), i)
            for i, code in decode_valid_rows(codes)
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(distances[:k], 1)
        ]
    return neighbours


def search(spark, codes, queries, k):
    dfs = (
        spark.createDataFrame(rows, "id long, code binary") for rows in (codes, queries)
    )
    conflicting_columns = dict.fromkeys(
        ["query", "shard", "rank", "distance"], F.lit("extra")
    )
    return hamming_search.find_nearest_codes(
        *(df.withColumns(conflicting_columns) for df in dfs), k
    )


@pytest.mark.parametrize("codes_per_shard", [10_000, 200])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, codes_per_shard):
    monkeypatch.setattr(hamming_search, "CODES_PER_SHARD", codes_per_shard)
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    nearby_codes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(100)
    ]
    int_codes = (
        [rng.getrandbits(64) for _ in range(400)] + nearby_codes + [centre] * 250
    )
    codes = list(enumerate((code.to_bytes(8, "little") for code in int_codes), -5))
    edge_cases = [
        (None, bytes(8)),
        (2000, None),
        (2001, b""),
        (2002, b"\xff" * 3),
        codes[3],
        codes[3],
    ]
    queries = codes[::9] + edge_cases
    assert_same_rows(
        search(spark, codes + edge_cases, queries, 10),
        brute_force(codes + edge_cases, queries, 10),
    )


def test_returns_all_neighbours_at_any_distance_when_fewer_than_k(spark):
    codes = [(1, bytes(33)), (2, b"\xff" * 33)]
    assert_same_rows(search(spark, codes, codes, 5), [(1, 1, 2, 264), (2, 1, 1, 264)])
    assert search(spark, [], codes, 5).isEmpty()


def test_binary_quantize_packs_sign_bits(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -3.0, 5.0],),
        ([],),
        (None,),
    ]
    codes_df = spark.createDataFrame(vectors, "v array<float>").select(
        hamming_search.binary_quantize(F.col("v"))
    )
    assert collect_rows(codes_df) == [
        (bytes([0b10000110, 0b10000000]),),
        (None,),
        (None,),
    ]
