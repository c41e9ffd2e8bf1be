"""Connected components of a graph given as edges, for any number of edges per node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.common import discard, stored, view_of


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, m): each node of ``edges`` (a, b) that isn't the smallest of its component, and that smallest node.

    Alternates two star operations until nothing changes: every node sends its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each is one grouped minimum and one join, so a node with very many edges
    is neither collected nor sorted in one place.
    """
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.filter("a != b").select(pair.alias("e")).select("e.*").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_neighbour(both).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "edges")
        discard(edges)
        least = _smallest_neighbour(large)
        joined = large.join(least, "a")
        small = joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        discard(large)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return view_of(edges, edges.select("a", F.col("b").alias("m")))
        before = now
