"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two columns of one orderable type, in either direction and
    with repeats; nulls and self links are ignored. Returns ``node`` and
    ``component`` for every node that is not itself the smallest of its
    component. Nodes are re-linked to their smallest neighbour until only
    stars remain, which takes a number of steps that grows with the logarithm
    of the longest chain. Every step is written to the shared folder.
    """
    a, b = links.columns
    edges = materialise(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    state = _fingerprint(edges)
    while True:
        edges = materialise(_small_star(_large_star(edges)), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node beside it."""
    both = edges.union(edges.select("component", "node"))
    smallest = both.groupBy("node").agg(F.min("component").alias("smallest"))
    return (both.join(smallest, "node").where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("smallest", "node").alias("component"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    others = edges.join(smallest, "node").where(F.col("component") != F.col("smallest"))
    return smallest.union(others.select("component", "smallest")).toDF("node", "component").distinct()
