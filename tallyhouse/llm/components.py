"""Distributed connected components for graphs too large for a single machine.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither step increases the edge count, and even long chains converge
in few iterations. Adjacency lists are never collected: each node's minimum neighbour is found with
an aggregation and a salted join.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import join_salted
from tallyhouse.runtime import checkpoint


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_parents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = join_salted(edges, min_parents, ["parent"], "left")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    is_min_parent = col("parent") == col("smallest")
    new_edges = join_salted(edges, _min_parent_per_node(edges), ["node"]).select(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        col("smallest").alias("parent"),
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    nodes = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return nodes.filter("is_child = 1 AND edges > 1").count() == 0


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` has two node id columns. Direction, duplicates, self-loops and nulls are ignored.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = checkpoint(edges.filter("node > parent").distinct())
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = checkpoint(next(steps)(edges))
    return edges.withColumnRenamed("parent", "root")
