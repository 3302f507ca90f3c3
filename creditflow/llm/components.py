"""Connected components of a link table, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a long, b long``); the
    component is the smallest node reachable.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until only stars are left.  No node's neighbours are
    ever gathered: they are reduced to their minimum and joined back.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "links",
    )
    before = None
    while (now := fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy("node").agg(F.min("component").alias("least"))
        hung = both.join(smallest, "node").where("component > node").select(
            F.col("component").alias("node"), F.least("node", "least").alias("component")
        ).distinct()
        smallest = hung.groupBy("node").agg(F.min("component").alias("least"))
        edges = stored(
            hung.join(smallest, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("component").alias("node"), "least"))).alias("e"))
            .select("e.node", F.col("e.least").alias("component"))
            .where("node <> component")
            .distinct(),
            "links",
        )
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component")), F.sum("component")).first())
