"""Exact nearest neighbours of binary codes by multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (TPAMI
2014). Codes are split into 16-bit segments, each with its own hash table. A search widens the radius of
one segment per step and verifies the candidates. By the pigeonhole principle, every code within
distance t has been found after step t, so it stops as soon as k verified codes are that close.

Codes are hash-partitioned into shards of bounded size, and each query block searches every shard. With
multiple shards the radius also grows across the cluster: a query completes once the shards together
have found its k neighbours, even if no single shard could have stopped early.
"""

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlake.llm.arrays import lengths_to_offsets, expand_ranges, run_starts
from dishlake.sources.scratch import materialize, materialize_with_metrics
from dishlake.sources.shipping import ship_package

CODES_PER_SHARD = 1_000_000
QUERIES_PER_BLOCK = 20_000

_SEGMENT_BITS = 16
_NEIGHBOURS_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "neighbour_id", "distance"], pa.int64())
)


def binary_quantize(vector: Column) -> Column:
    """Quantize each component to one bit, set if it is positive. Return null for a null or empty vector."""

    def bit_at(position: Column) -> Column:
        component = F.get(vector, position)
        return F.coalesce((component > 0) & ~F.isnan(component), F.lit(False)).cast(
            "int"
        )

    def hex_digit_at(index: Column) -> Column:
        return F.hex(
            sum(bit_at(4 * index + offset) * (8 >> offset) for offset in range(4))
        )

    digit_indices = F.sequence(
        F.lit(0), (2 * F.ceil(F.size(vector) / 8) - 1).cast("int")
    )
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(digit_indices, hex_digit_at), "")),
    )


def find_nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's ``k`` nearest codes as ``query_id``, ``rank``, ``neighbour_id`` and ``distance``.

    Both DataFrames need an integer ``id`` and a binary ``code``; other columns are ignored. Rows with a
    null in either are dropped, rows are deduplicated, and shorter codes are zero-padded. A query never
    matches its own id. Ties go to the smaller id. With fewer than ``k`` codes a query returns all of
    them, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = codes.sparkSession
    ship_package(spark)
    codes, code_metrics = _materialize_codes(codes)
    queries, query_metrics = _materialize_codes(queries)
    segments = -(
        -8
        * max(code_metrics["bytes"] or 1, query_metrics["bytes"] or 1)
        // _SEGMENT_BITS
    )
    shards = max(1, -(-code_metrics["rows"] // CODES_PER_SHARD))

    results, num_pending = [], query_metrics["rows"]
    *early_radii, max_radius = _search_radii(segments, shards)
    for radius in early_radii:
        neighbours = materialize(
            _search_within_radius(
                codes, queries, num_pending, shards, segments, k, radius
            )
        )
        completed = neighbours.filter(F.col("rank") == k).select("query")
        results.append(neighbours.join(completed, "query", "left_semi"))
        queries, metrics = materialize_with_metrics(
            queries.join(completed, "query", "left_anti"), rows=F.count("*")
        )
        if not (num_pending := metrics["rows"]):
            break
    else:
        results.append(
            _search_within_radius(
                codes, queries, num_pending, shards, segments, k, max_radius
            )
        )
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "rank", "neighbour_id", "distance"
    )


class MultiIndex:
    """Hash tables for one shard. Duplicate codes share an entry that keeps their ``max_ids`` smallest ids."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, max_ids: int):
        order = np.lexsort([ids, *codes])
        self._ids = ids[order]
        self._firsts = run_starts(*codes[:, order])
        self._copies = np.minimum(np.diff(self._firsts, append=len(ids)), max_ids)
        self._codes = codes[:, order[self._firsts]]
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                lengths_to_offsets(np.bincount(keys, minlength=1 << _SEGMENT_BITS)),
            )
            for keys in self._codes
        ]

    def nearest(
        self, query_id: int, code: np.ndarray, k: int, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest codes within ``radius``."""
        ids = distances = np.empty(0, np.int64)
        for step in range(radius + 1):
            entries, entry_distances = self._first_met(code, step)
            ids = np.append(
                ids,
                self._ids[expand_ranges(self._firsts[entries], self._copies[entries])],
            )
            distances = np.append(
                distances, np.repeat(entry_distances, self._copies[entries])
            )
            order = np.lexsort([ids, distances])
            top_k = order[(ids[order] != query_id) & (distances[order] <= radius)][:k]
            ids, distances = ids[top_k], distances[top_k]
            if len(top_k) == k and distances[-1] <= step:
                break
        return ids, distances

    def _first_met(self, code: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries first found at this step, with their full Hamming distances."""
        radius, segment = divmod(step, len(code))
        order, offsets = self._tables[segment]
        keys = _bit_flip_masks(radius) ^ int(code[segment])
        entries = order[expand_ranges(offsets[keys], offsets[keys + 1] - offsets[keys])]
        segment_distances = np.bitwise_count(
            self._codes[:, entries] ^ code[:, None]
        ).astype(np.int64)
        is_new = (segment_distances * len(code) + np.arange(len(code))[:, None]).min(
            axis=0
        ) == step
        return entries[is_new], segment_distances[:, is_new].sum(axis=0)


@cache
def _bit_flip_masks(count: int) -> np.ndarray:
    """Return all XOR masks that flip exactly ``count`` bits of a segment."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << _SEGMENT_BITS)) == count)


def _search_radii(segments: int, shards: int) -> list[int]:
    """Return the radius of each pass. Each adds one bit per segment, and the last is exhaustive."""
    early_radii = [bits * segments - 1 for bits in (2, 3, 4)] if shards > 1 else []
    return [*early_radii, segments * _SEGMENT_BITS]


def _materialize_codes(rows: DataFrame) -> tuple[DataFrame, dict]:
    deduplicated = (
        rows.select(F.col("id").cast("long").alias("id"), "code").dropna().distinct()
    )
    indexed = deduplicated.withColumn("query", F.monotonically_increasing_id())
    return materialize_with_metrics(
        indexed, rows=F.count("*"), bytes=F.max(F.length("code"))
    )


def _search_within_radius(
    codes: DataFrame,
    queries: DataFrame,
    waiting: int,
    shards: int,
    segments: int,
    k: int,
    radius: int,
) -> DataFrame:
    """Return each query's ``k`` nearest codes within ``radius`` across all shards."""
    cores_per_shard = codes.sparkSession.sparkContext.defaultParallelism // shards
    blocks = max(1, cores_per_shard, -(-waiting // QUERIES_PER_BLOCK))

    def bucket_and_replicate(
        rows: DataFrame, bucket_col: str, buckets: int, copy_col: str, copies: int
    ) -> DataFrame:
        rows = rows.withColumn(
            bucket_col, F.pmod(F.xxhash64("id", "code"), buckets).cast("int")
        )
        return rows.withColumn(
            copy_col, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard, block, segments, k, radius), _NEIGHBOURS_SCHEMA
        )

    candidates = (
        bucket_and_replicate(codes.drop("query"), "shard", shards, "block", blocks)
        .groupBy("shard", "block")
        .cogroup(
            bucket_and_replicate(queries, "block", blocks, "shard", shards).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            search, "query long, query_id long, neighbour_id long, distance long"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy("distance", "neighbour_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_shard(
    shard: pa.Table, block: pa.Table, segments: int, k: int, radius: int
) -> Iterator[pa.RecordBatch]:
    if not len(shard) or not len(block):
        return
    index = MultiIndex(
        shard["id"].to_numpy(), _split_into_segments(shard["code"], segments).T, k + 1
    )
    queries = zip(
        block["query"].to_pylist(),
        block["id"].to_pylist(),
        _split_into_segments(block["code"], segments),
    )
    for query, query_id, code in queries:
        ids, distances = index.nearest(query_id, code, k, radius)
        yield pa.record_batch(
            [[query] * len(ids), [query_id] * len(ids), ids, distances],
            schema=_NEIGHBOURS_SCHEMA,
        )


def _split_into_segments(codes: pa.ChunkedArray, segments: int) -> np.ndarray:
    padded = b"".join(code.ljust(2 * segments, b"\0") for code in codes.to_pylist())
    return np.frombuffer(padded, np.uint16).reshape(-1, segments)
