"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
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

from cabclock.llm.tables import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the root (minimum) node.

    ``edges`` has two node columns. Uses the connect, shortcut and alter steps of Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components" (2019): each node's parent is
    its minimum neighbour, its parent edge is redirected to the grandparent, and its other edges are
    redirected to the parents of their endpoints. Each iteration halves path lengths, and adjacency
    lists are never collected.
    """
    edges = _orient_edges(edges, *map(col, edges.columns))
    while not _is_star_forest(edges):
        parents = checkpoint(edges.groupBy("node").agg(F.min("lower").alias("parent")))
        joined_df = edges.join(parents, "node").join(
            parents.toDF("lower", "above"), "lower", "left"
        )
        src = when(col("lower") == col("parent"), col("node")).otherwise(col("parent"))
        edges = _orient_edges(joined_df, src, coalesce("above", "lower"))
    return edges.toDF("node", "component")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    pairs = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    return checkpoint(pairs.filter("node != lower").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("goes_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("all"), F.max("goes_down").alias("down")
    )
    return degrees.filter("down = 1 AND all > 1").isEmpty()
