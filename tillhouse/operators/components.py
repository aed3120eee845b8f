"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is polylogarithmic in component size. Each step is a per-node minimum followed
by a join, so no task has to collect all the neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the smallest node in its component.

    Root nodes are omitted from the result.
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = materialize(links.distinct())
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node to the minimum neighbour of each of its smaller neighbours."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(links, min_neighbours, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to their minimum."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(links, min_neighbours, "node", "inner")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node links to exactly one root and no root has an outgoing edge."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("leaves").alias("outgoing"), F.count("*").alias("degree")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()
