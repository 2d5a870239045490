"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import settled, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach, and
    leaves no other table behind. See ``_labelled``."""
    return settled(lambda: _labelled(links), "components")


def _labelled(links: DataFrame) -> DataFrame:
    """Labels every node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node``, ``component`` for all nodes that have a link. Alternates large-star and
    small-star steps: first every node's larger neighbours, then its smaller ones, are linked to
    its smallest neighbour, until each component is a star. The number of steps grows with the
    logarithm of the component size. Neighbour lists are never gathered: a step is a minimum per
    node (combined before the shuffle) and a join that adaptive execution can split.
    """
    edges = links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = stored(edges.distinct(), "edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a <> b").distinct(), "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
        edges = stored(small.where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger node ``a`` has one link only, to a node ``b`` that has no smaller neighbour itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count(F.lit(1)).alias("links"))
    return nodes.agg(F.count_if((F.col("ups") > 0) & (F.col("links") > 1))).first()[0] == 0
