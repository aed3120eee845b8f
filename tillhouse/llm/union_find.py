"""Distributed union-find in which no task holds more than one batch of edges in memory.

Each batch is reduced to star graphs rooted at their smallest ids. Between iterations, edges are
repartitioned by node, which merges that node's stars, and pointer jumping moves each edge to the
root of its root, which halves the paths that span batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint
from tillhouse.operators.joins import lookup_join

_LINKS_SCHEMA = "node long, root long"


def union_find(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of the pairs (``a``, ``b``) to ``root``, the smallest id in its component.

    Root nodes are omitted from the result.
    """
    links = checkpoint(pairs.select("a", "b").mapInArrow(_union_batches, _LINKS_SCHEMA))
    while not _has_converged(links):
        parents = links.groupBy(F.col("node").alias("root")).agg(
            F.min(links["root"]).alias("parent")
        )
        compressed = lookup_join(links, parents, "root").selectExpr(
            "node", "coalesce(parent, root) AS root"
        )
        links = checkpoint(
            compressed.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_union_batches, _LINKS_SCHEMA)
        )
    return links


def _has_converged(links: DataFrame) -> bool:
    """Return whether every ``node`` appears in exactly one row and never as a ``root``."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_node) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents: dict[int, int] = {}
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            low, high = sorted((_find_root(parents, a), _find_root(parents, b)))
            if low != high:
                parents[high] = low
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch(
            {
                "node": pa.array(list(parents), pa.int64()),
                "root": pa.array(roots, pa.int64()),
            }
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    """Find the root of a node, applying path halving to ``parents`` in place."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
