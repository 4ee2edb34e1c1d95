"""Connected components of an edge table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupline.llm.storage import land


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(edges: DataFrame, both: bool) -> DataFrame:
    """Hangs neighbours of each node on their smallest one.

    With ``both``, a node's larger neighbours move to the smallest of all its
    neighbours; without, the node and its smaller neighbours do.
    """
    if both:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = edges.join(least, "a")
    if both:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b) but the roots themselves.

    The root is the smallest node that can be reached. Edges are hung over to
    smaller neighbours in turns until they form stars, which takes a number of
    turns that grows with the logarithm of the component, not with its diameter.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = land(edges.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        edges = land(_star(_star(edges, both=True), both=False), "edges")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
