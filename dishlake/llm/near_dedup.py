"""Near-duplicate detection using BagMinHash LSH candidates, verified by exact multiset overlap.

Buckets are never expanded into all pairs, and their size is not capped.

1. Collapse texts with the same bag of shingles into one node.
2. Verify each node against the most central member of each of its buckets. This resolves nearly
   every bucket, however large, in linear time.
3. A bucket that still spans several classes may contain an edge that does not involve its centre.
   Keep only the nodes that share enough shingles with other classes to have such an edge, which
   filters out texts that merely have a passage in common.
4. Compare the remaining nodes in tiles of bounded size, each of which returns a spanning forest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.llm.arrays import lengths_to_offsets, sliced
from dishlake.llm.bag_minhash import Bags, band_keys
from dishlake.llm.documents import (
    KEY_COLUMNS,
    KEY_DDL,
    Documents,
    join_document_results,
)
from dishlake.llm.linking import with_connected_component
from dishlake.operators import joins
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_shuffles,
)

SHINGLES_PER_BLOCK = 200_000

_SIGNATURE_BATCH_BYTES = 1 << 18
_TEXTS_PER_BATCH = 500
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their shingles (``words`` words
    each) is at least ``threshold``. With the default bands, the false negative rate is 1 in 20,000 at
    a similarity of 0.8 and 1 in 5 billion at 0.9.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_width: int = 5

    def __post_init__(self):
        if (
            min(self.words, self.bands, self.band_width) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def reached(self, overlap, size, other_size):
        """Return whether bags with these sizes and overlap meet the threshold. Accepts columns or arrays."""
        return (
            1 + self.threshold
        ) * overlap + _ROUNDING_TOLERANCE >= self.threshold * (size + other_size)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A class is a connected component of the near-duplicate graph. Its id is its smallest ``doc_id``
    (nulls last), and that row is kept; if the row is duplicated, only one copy is kept. Words are split
    on ASCII whitespace and lowercased. A text shorter than a shingle matches only texts with the same
    words, so null, empty and blank texts form one class. Texts may have any length, other columns are
    ignored, and empty input produces empty output.
    """
    return _compute_dedup_results(Documents(docs), similarity).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps for each class, with all its columns."""
    corpus = Documents(docs)
    return corpus.keep(_compute_dedup_results(corpus, similarity))


def _compute_dedup_results(
    corpus: Documents, similarity: SimilarityConfig
) -> DataFrame:
    signatures = materialize(
        corpus.rows.select(*KEY_COLUMNS, "doc_id", "text")
        .mapInArrow(
            partial(_compute_signatures, similarity),
            f"{KEY_DDL}, doc_id long, bag binary, buckets array<long>",
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes, metrics = materialize_with_metrics(
        signatures.groupBy("bag")
        .agg(
            F.min(F.struct(*KEY_COLUMNS, "node", "doc_id", "buckets")).alias("first"),
            F.count("*").alias("rows"),
        )
        .select("bag", "rows", "first.*"),
        copies=F.max("rows"),
    )
    classes = _assign_classes(corpus, nodes, similarity)
    class_members = materialize(
        nodes.drop("buckets")
        .join(classes, "node", "left")
        .filter(F.col("class").isNotNull() | (F.col("rows") > 1))
        .withColumn("class", F.coalesce("class", "node"))
    )
    leader = F.min(F.struct(*KEY_COLUMNS, "node", "doc_id"))
    leaders = _filter_groups_with_stats(
        class_members, "class", leader=leader, class_size=F.sum("rows")
    )
    is_singleton = F.col("leader").isNull()
    is_skewed = (metrics["copies"] or 0) > joins.ROWS_PER_SALT
    leaders = leaders.select("bag", "leader", "class_size")
    return lookup_join(
        signatures.drop("buckets"), leaders, ["bag"], salted=is_skewed
    ).select(
        *KEY_COLUMNS,
        "doc_id",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("leader.doc_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_singleton | (F.col("node") == F.col("leader.node"))).alias("kept"),
    )


def _filter_groups_with_stats(
    rows: DataFrame, key: str, having: Column | None = None, **aggs: Column
) -> DataFrame:
    """Return the rows of groups that satisfy ``having``, adding the group's ``members`` count and ``aggs``.

    Group sizes are computed anyway, so checking whether the join needs salting costs nothing extra.
    """
    agg_exprs = (
        expr.alias(name) for name, expr in {"members": F.count("*"), **aggs}.items()
    )
    groups = rows.groupBy(key).agg(
        *agg_exprs, (F.lit(True) if having is None else having).alias("chosen")
    )
    groups, metrics = materialize_with_metrics(
        groups.filter("chosen").drop("chosen"), largest=F.max("members")
    )
    return lookup_join(
        rows,
        groups,
        [key],
        "inner",
        salted=(metrics["largest"] or 0) > joins.ROWS_PER_SALT,
    )


def _has_multiple_classes() -> Column:
    return F.min("class") < F.max("class")


def _assign_classes(
    corpus: Documents, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``class`` of each ``node`` that shares a bucket with another node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    members = materialize(
        _filter_groups_with_stats(node_buckets, "bucket", F.count("*") > 1)
    )
    candidates = materialize(
        members.groupBy("node").agg(F.sum("members").alias("centrality"))
    )
    bags = materialize(
        join_document_results(
            corpus.texts,
            nodes.join(candidates, "node").select(*KEY_COLUMNS, "node"),
            KEY_COLUMNS,
        )
        .select("node", "text")
        .mapInArrow(
            partial(_compute_shingles, similarity), "node long, shingles array<long>"
        )
    )
    members = members.select("node", "bucket")
    edges = _links_to_centres(members.join(candidates, "node"), bags, similarity)
    classes = materialize(
        with_connected_component(candidates.select("node"), "node", edges, "class")
    )
    release_shuffles(corpus.spark)

    unresolved = _filter_groups_with_stats(
        members.join(classes, "node"), "bucket", _has_multiple_classes()
    )
    unresolved = materialize(unresolved.drop("members"))
    merge_candidates, metrics = materialize_with_metrics(
        _find_cross_class_candidates(unresolved, bags, similarity), rows=F.count("*")
    )
    if not metrics["rows"]:
        return classes
    unresolved = unresolved.join(merge_candidates, "node", "left_semi")
    neighbours = _filter_groups_with_stats(
        unresolved, "bucket", _has_multiple_classes(), least=F.min("node")
    )
    merge_candidates = materialize(
        with_connected_component(
            merge_candidates, "node", neighbours.select("node", "least"), "area"
        )
    )
    merged = with_connected_component(
        classes, "class", _links_in_tiles(merge_candidates, bags, similarity), "merged"
    )
    return merged.select("node", F.col("merged").alias("class"))


def _links_to_centres(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from nodes to each bucket's centre, the member with the largest total bucket size."""
    with_centres = _filter_groups_with_stats(
        members, "bucket", centre=F.max(F.struct("centrality", "node"))["node"]
    )
    pairs = (
        with_centres.filter(F.col("node") != F.col("centre"))
        .select("node", "centre")
        .distinct()
    )
    pairs, metrics = materialize_with_metrics(pairs, rows=F.count("*"))
    centre_bags = join_document_results(
        bags.toDF("centre", "others"), pairs.select("centre").distinct(), "centre"
    )
    may_be_skewed = metrics["rows"] > joins.ROWS_PER_SALT
    node_bags = join_document_results(bags, pairs, "node")
    bag_pairs = lookup_join(
        node_bags, centre_bags, ["centre"], count_on=pairs, salted=may_be_skewed
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_similar = similarity.reached(overlap, F.size("shingles"), F.size("others"))
    return bag_pairs.filter(is_similar).select("node", "centre")


def _find_cross_class_candidates(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other classes to possibly meet the threshold."""
    shingles = join_document_results(
        bags, members.select("node", "class").distinct(), "node"
    ).select(
        "node",
        "class",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    overlaps = (
        _filter_groups_with_stats(shingles, "shingle", _has_multiple_classes())
        .groupBy("node", "class", "size")
        .count()
    )
    return overlaps.filter(
        similarity.reached(F.col("count"), F.col("size"), F.col("count"))
    ).drop("count")


def _links_in_tiles(
    candidates: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between classes by probing each ``area`` with the nodes outside its largest class by shingles."""
    areas = (
        candidates.groupBy("area", "class")
        .agg(F.sum("size").alias("size"))
        .groupBy("area")
        .agg(
            F.max(F.struct("size", "class"))["class"].alias("heaviest"),
            F.ceil((F.sum("size") - F.max("size")) / SHINGLES_PER_BLOCK).alias(
                "probe_blocks"
            ),
            F.ceil(F.sum("size") / SHINGLES_PER_BLOCK).alias("blocks"),
        )
        .filter(F.col("probe_blocks") > 0)
    )

    def assign_tiles(num_blocks_col: str, other_num_blocks_col: str, is_probe: bool):
        block = F.pmod(F.xxhash64("node"), F.col(num_blocks_col))
        return F.transform(
            F.sequence(F.lit(0), F.col(other_num_blocks_col) - 1),
            lambda other_block: F.struct(
                (block if is_probe else other_block).alias("probe_block"),
                (other_block if is_probe else block).alias("block"),
                F.lit(is_probe).alias("is_probe"),
            ),
        )

    target_tiles = assign_tiles("blocks", "probe_blocks", False)
    probe_tiles = assign_tiles("probe_blocks", "blocks", True)
    tiles = F.when(F.col("class") == F.col("heaviest"), target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return (
        join_document_results(
            bags, lookup_join(candidates, areas, ["area"], "inner"), "node"
        )
        .select("area", "class", "shingles", F.inline(tiles))
        .groupBy("area", "probe_block", "block")
        .applyInArrow(lambda tile: _spanning_links(tile, similarity), "a long, b long")
    )


def _spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest over classes that connects every probe to all targets similar to it."""
    tile = tile.sort_by("is_probe")
    num_targets = len(tile) - np.count_nonzero(tile["is_probe"].to_numpy())
    bags = tile["shingles"].combine_chunks()
    classes = tile["class"].to_numpy().copy()
    sizes = bags.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(
        bags.flatten().to_numpy(), return_inverse=True
    )
    edges = []
    for probe in range(num_targets, len(tile)):
        if (classes[:num_targets] == classes[probe]).all():
            continue
        in_probe = np.zeros(len(unique_shingles), np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        overlaps = np.add.reduceat(
            in_probe[shingle_ids[: offsets[num_targets]]],
            offsets[:num_targets],
            dtype=np.int32,
        )
        matches = np.unique(
            classes[:num_targets][
                similarity.reached(overlaps, sizes[probe], sizes[:num_targets])
            ]
        )
        edges += [
            (classes[probe], other) for other in matches if other != classes[probe]
        ]
        classes[np.isin(classes, matches)] = classes[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), names=["a", "b"]
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, _SIGNATURE_BATCH_BYTES):
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            rows = batch.slice(start, _TEXTS_PER_BATCH)
            bags = Bags.of(rows["text"], similarity.words)
            keys = band_keys(
                bags.signatures(similarity.bands * similarity.band_width),
                similarity.bands,
            )
            buckets = pa.FixedSizeListArray.from_arrays(keys.ravel(), similarity.bands)
            rows = rows.drop_columns("text").append_column(
                "bag", pa.array(bags.fingerprints(), pa.binary())
            )
            yield rows.append_column("buckets", buckets.cast(pa.list_(pa.int64())))


def _compute_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        bags = Bags.of(batch["text"], similarity.words)
        yield pa.record_batch({"node": batch["node"], "shingles": bags.as_sets()})
