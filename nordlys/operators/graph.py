"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.operators.relational import join_lookup
from nordlys.sources.tables import fresh_dir, read_back, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) of every vertex in the links (a, b).

    Every vertex carries the label of its group, at first its own name. In each round a group
    takes over the smallest label that a link shows it, and every vertex then follows its
    label to that one's own label. Groups so join in chains whose length halves each round,
    and a group of any size is renamed through one row, that of its label. Links may repeat
    and point either way; a link of a vertex with itself makes it a component of its own.
    """
    folder = fresh_dir(links.sparkSession, "components")

    def save(df: DataFrame) -> DataFrame:
        return read_back(df, write_table(df, folder))

    links = save(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    ends = links.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    labels = save(ends.withColumn("component", F.col("vertex")))
    while True:
        of_a = labels.select(F.col("vertex").alias("a"), F.col("component").alias("group_a"))
        of_b = labels.select(F.col("vertex").alias("b"), F.col("component").alias("group_b"))
        apart = links.join(of_a, "a").join(of_b, "b").where("group_a != group_b")
        larger, offer = F.greatest("group_a", "group_b"), F.least("group_a", "group_b")
        end = F.when(F.col("group_a") > F.col("group_b"), F.col("a")).otherwise(F.col("b"))
        offers = apart.select(F.explode(F.array(larger, end)).alias("vertex"), offer.alias("offer"))
        offers = save(offers.groupBy("vertex").agg(F.min("offer").alias("offer")))
        if offers.isEmpty():
            return labels
        renamed = save(labels.join(offers, "vertex", "left").select("vertex", F.least("component", "offer").alias("component")))
        heads = renamed.select(F.col("vertex").alias("component"), F.col("component").alias("head"))
        labels = save(join_lookup(renamed, heads, "component").select("vertex", F.col("head").alias("component")))
