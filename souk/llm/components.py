"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges(a, b)``: columns ``node`` and ``root``, the least node of its component.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its least neighbour.  Every step
    moves whole paths closer to their least node, keeps at most the edges it
    was given, and combines before it shuffles, so one hub with very many
    edges is no burden.  Loops and repeated edges are allowed; no edge gives
    an empty table."""
    stars = written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = written(larger.where("a <> b").distinct(), "edges")  # now b < a everywhere
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = written(smaller.union(least.select("a", "least")).where("a <> b").distinct(), "edges")
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            break
        stars = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct())
