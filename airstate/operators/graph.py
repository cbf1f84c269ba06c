"""Connected components of an edge list, grouped by a partition key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, group: list[str]) -> DataFrame:
    """Label every node of ``edges`` (columns ``src``, ``dst`` plus ``group``)
    with the smallest node of its component within its group.

    Every round hangs each node's neighbours on the smallest of them, first
    the larger neighbours, then the smaller ones, so that components shrink
    to stars in a number of rounds that grows with the logarithm of their
    size, however long a chain is.  A round is two joins and aggregations on
    (group, node); ``checkpoint()`` cuts the lineage after each, so that a
    lost executor costs one round at most.
    Returns (group..., node, label); an edge from a node to itself labels it.
    """
    edges = edges.checkpoint()  # read twice below
    nodes = edges.select(*group, F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = (
        edges.where("src <> dst")
        .select(*group, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(*group, F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy(*group, "src").agg(F.least(F.min("dst"), F.col("src")).alias("_least"))
        links = (
            both.where("dst > src").join(smallest, [*group, "src"]).select(*group, F.col("dst").alias("src"), F.col("_least").alias("dst"))
        ).distinct()
        smallest = links.groupBy(*group, "src").agg(F.min("dst").alias("_least"))
        joined = links.join(smallest, [*group, "src"])
        links = (
            joined.select(*group, F.col("dst").alias("src"), F.col("_least").alias("dst"))
            .unionByName(smallest.select(*group, "src", F.col("_least").alias("dst")))
            .where("src <> dst")
            .distinct()
            .checkpoint()
        )
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return nodes.join(links.withColumnsRenamed({"src": "node", "dst": "_least"}), [*group, "node"], "left").select(
        *group, "node", F.coalesce("_least", "node").alias("label")
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a value that changes when any of them does."""
    row = links.select(F.xxhash64(*links.columns).alias("h")).agg(F.count("h"), F.bit_xor("h"), F.sum(F.col("h") % 1_000_003)).first()
    return tuple(row)
