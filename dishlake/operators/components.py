"""Connected components, computed by repeatedly replacing edge endpoints with their minimum neighbours.

Implements the connect, shortcut and alter scheme of Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (SOSA 2019). The iteration count is polylogarithmic in path
length, and the edge count never grows. Adjacency lists are never collected: each node's minimum
neighbour is computed with an aggregate and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import materialize_with_metrics


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Link each node to the minimum node with the same keys, to avoid generating all pairs."""
    df = df.select(node_col, *keys).dropna()
    bounds = df.groupBy(*keys).agg(
        F.min(node_col).alias("_least"), F.max(node_col).alias("_most")
    )
    shared_keys = bounds.filter(F.col("_least") < F.col("_most"))
    return lookup_join(df, shared_keys, keys, "inner").select(node_col, "_least")


def with_connected_components(
    nodes: DataFrame, node_col: str, links: DataFrame, out_col: str
) -> DataFrame:
    """Add ``out_col``, the minimum node in each node's component. ``links`` is a two-column edge list."""
    edges, num_changed = _materialize_edges(
        links.toDF("a", "b").withColumn("moved", F.lit(True))
    )
    while num_changed:
        edges, num_changed = _materialize_edges(_contract_edges(edges))
    # At convergence, every edge links a node directly to the minimum node of its component.
    return lookup_join(nodes, edges.toDF(node_col, out_col), [node_col]).withColumn(
        out_col, F.coalesce(out_col, node_col)
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, the minimum of its smaller neighbours.

    An edge from a node to its own parent keeps its ``high`` endpoint so that the node stays connected.
    """
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = lookup_join(edges, parents.toDF("high", "high_parent"), ["high"])
    joined = lookup_join(
        joined, parents.toDF("low", "low_parent"), ["low"], count_on=edges
    )
    is_parent_edge = F.col("low") == F.col("high_parent")
    return joined.select(
        F.when(is_parent_edge, F.col("high"))
        .otherwise(F.col("high_parent"))
        .alias("a"),
        F.coalesce("low_parent", "low").alias("b"),
        (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
    )


def _materialize_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated (high, low) edges without self-loops, and the number that changed."""
    edges, metrics = materialize_with_metrics(
        links.filter(F.col("a") != F.col("b"))
        .groupBy(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .agg(F.bool_or("moved").alias("moved")),
        moved=F.count_if("moved"),
    )
    return edges.drop("moved"), metrics["moved"]
