"""Connected components of a graph whose edges are rows, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletale.session import stage_columns


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of one orderable type. Returns ``node`` and
    ``component``; nodes without an edge to another node are absent. Each
    step points neighbours at the smallest node they can see, so the number
    of rounds grows with the logarithm of the graph, never with a chain's
    length. A node's smallest neighbour is found with partial aggregation
    and joined back, so that a hub's edges can be split over tasks.
    """
    a, b = edges.columns
    current = stage_columns(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    )
    before = None
    while True:
        mark = _fingerprint(current)
        if mark == before or mark[0] == 0:
            break
        before = mark
        current = stage_columns(_small_star(_large_star(current)), instead_of=current)
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.where("v > u")
        .join(smallest, "u")
        .select(F.col("v").alias("high"), F.least("m", "u").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("m"))
    joined = edges.join(smallest, "high")
    return (
        joined.select(F.col("low").alias("high"), F.col("m").alias("low"))
        .where("high > low")
        .unionByName(smallest.select("high", F.col("m").alias("low")))
        .distinct()
    )
