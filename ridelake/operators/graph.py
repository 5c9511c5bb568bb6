"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import shared_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    Returns (node, component) for each node that is linked to another one; a
    NULL end or a node linked only to itself is ignored. Nodes may be of any
    type that can be ordered.

    Every round first points the larger neighbours of a node at its smallest
    neighbour, then the smaller ones, until each component is one star around
    its smallest node. Paths shrink by a constant factor each round, so the
    number of rounds follows the logarithm of the longest one. The rounds are
    aggregates and joins on the node, and each is checkpointed to the shared
    folder, which keeps plans short and lets a lost executor redo one round.
    """
    shared_dir(edges.sparkSession)
    links = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("to")))
             .distinct().checkpoint())
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        links = _point_smaller(_point_larger(links)).checkpoint()
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())


def _point_larger(links: DataFrame) -> DataFrame:
    """Links from each node's larger neighbours to the smallest of it and all its neighbours."""
    ends = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = ends.groupBy("node").agg(F.min("to").alias("least")).select(
        F.col("node").alias("to"), F.least("node", "least").alias("least"))
    return links.join(least, "to").select("node", F.col("least").alias("to")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    """Links from each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    others = links.join(least, "node").where(F.col("to") != F.col("least"))
    return (others.select(F.col("to").alias("node"), F.col("least").alias("to"))
            .unionByName(least.withColumnRenamed("least", "to")).distinct())


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label the nodes of both sides with the smallest right-side id of their component.

    ``edges`` holds (left, right) pairs; equal numbers on the two sides are
    different nodes. Returns (left, label) and (right, label).
    """
    sided = edges.select(
        F.struct(F.lit(0).alias("side"), F.col(right).alias("id")).alias("r"),
        F.struct(F.lit(1).alias("side"), F.col(left).alias("id")).alias("l"))
    found = connected_components(sided, "l", "r").select(
        "node.side", "node.id", F.col("component.id").alias("label"))
    return (found.where("side = 1").select(F.col("id").alias(left), "label"),
            found.where("side = 0").select(F.col("id").alias(right), "label"))
