"""Connected components for graphs whose edges mostly form stars, such as near-duplicate graphs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.operators.components import with_connected_components
from dishlake.sources.scratch import materialize_with_metrics

LINKS_PER_BLOCK = 500_000


def with_connected_component(
    nodes: DataFrame, node: str, links: DataFrame, name: str
) -> DataFrame:
    """Add column ``name``: the smallest id connected to ``node`` by ``links``, an edge list of two long columns.

    Each bounded block of edges is first contracted to stars in memory. Joins then connect the stars of
    different blocks, which takes far fewer iterations than joining the original edges would.
    """
    links, metrics = materialize_with_metrics(links.toDF("a", "b"), links=F.count("*"))
    num_blocks = metrics["links"] // LINKS_PER_BLOCK + 1
    bucketed_links = links.withColumn("block", F.pmod(F.xxhash64("a", "b"), num_blocks))
    stars = bucketed_links.groupBy("block").applyInArrow(
        _contract_to_stars, "a long, b long"
    )
    if num_blocks > 1:
        return with_connected_components(nodes, node, stars, name)
    return nodes.join(stars.toDF(node, name), node, "left").withColumn(
        name, F.coalesce(name, node)
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Link every node to the smallest node in its component, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"a": nodes, "b": nodes[parents]})
