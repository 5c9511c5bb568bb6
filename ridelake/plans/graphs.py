"""Collusion rings: riders and drivers linked by repeated completed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph import bipartite_components


def collusion_rings(trips: DataFrame, min_trips: int = 3, min_nodes: int = 3) -> DataFrame:
    """Connected rider-driver groups with at least ``min_nodes`` members.

    An edge joins a rider and a driver sharing at least ``min_trips``
    completed trips. Components are labelled by their smallest driver id.
    """
    edges = (trips.where((F.col("status") == F.lit("completed")) & F.col("rider_id").isNotNull()
                         & F.col("driver_id").isNotNull())
             .groupBy("rider_id", "driver_id").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= min_trips).select("rider_id", "driver_id"))
    riders, drivers = bipartite_components(edges, "rider_id", "driver_id")
    edge_counts = (edges.join(drivers, "driver_id").groupBy("label")
                   .agg(F.count(F.lit(1)).alias("edges")))
    nodes = (riders.select(F.lit("rider").alias("node_type"), F.col("rider_id").alias("node_id"), "label")
             .unionByName(drivers.select(F.lit("driver").alias("node_type"),
                                         F.col("driver_id").alias("node_id"), "label")))
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    big = sizes.where(F.col("component_size") >= min_nodes).join(edge_counts, "label")
    return nodes.join(big, "label").select(
        "node_type", "node_id", F.col("label").alias("component_id"),
        F.col("component_size").cast("long").alias("component_size"),
        F.col("edges").cast("long").alias("edges"))
