"""Connected components of a large graph, by large-star and small-star rounds.

A round links every vertex with the smallest one it knows, first on behalf of its larger
neighbours and then of its smaller ones (Kiveris and others, "Connected Components in
MapReduce and Beyond"). The graph turns into stars around the smallest vertex of each
component in about log(n) rounds. A vertex's neighbours stream through a sorted join; no task
holds them in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.llm.staging import Workspace


def _star(pairs: DataFrame) -> DataFrame:
    """For (a, b) pairs: links every b, and a itself, with the least of a and all its b."""
    least = pairs.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    return pairs.join(least, "a")


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex of the links (a, b).

    Links may repeat and point either way; links of a vertex with itself do nothing.
    """
    space = Workspace(links.sparkSession, name)
    edges = space.save(links.select("a", "b").where("a != b"), "links")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.where("a != b").distinct()
        small = _star(down).select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = space.save(small.select("e.a", F.col("e.least").alias("b")).where("a != b").distinct(), f"round-{turn}")
        now = edges.select(state.alias("s")).first()[0]
        if turn:
            space.drop(f"round-{turn - 1}")
        if now == before:
            break
        before, turn = now, turn + 1
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component")).distinct()
