"""Puts every document before the one that follows it by id, without one global sort task.

Quantiles of the ids cut the documents into many buckets. The first document of the next
bucket is sent along as a look-ahead row, so a task that streams through its sorted
buckets always meets the next document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_at_or_below(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    known = F.array(*map(F.lit, bounds))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, s: F.when((i + s <= len(bounds)) & (F.get(known, i + s - 1) <= value), i + s).otherwise(i),
    )


def with_lookahead(docs: DataFrame) -> DataFrame:
    """doc_id, text, ``bucket`` and ``ahead`` of every document, in order within each task.

    Rows with ``ahead`` true end a bucket: they are copies of the document after it (of
    the first document, for the last bucket). Null ids come first; rows with the same id
    follow each other by the hash of their text.
    """
    spark = docs.sparkSession
    buckets = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = sorted({int(b) for b in docs.select("doc_id").approxQuantile("doc_id", shares, 0.2 / buckets)})
    docs = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(count_at_or_below(F.col("doc_id"), bounds), F.lit(0)).alias("bucket"),
    )
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text_hash")
    # One row for each bucket, so their number is bounded by the setting above.
    firsts = docs.groupBy("bucket").agg(F.min(order).alias("first")).orderBy("bucket").collect()
    heads = spark.createDataFrame(
        [(r.first.doc_id, r.first.text_hash, firsts[i - 1].bucket) for i, r in enumerate(firsts)],
        "head_id long, head_hash long, before int",
    )
    is_head = F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("text_hash") == F.col("head_hash"))
    place = F.struct(F.col("bucket"), F.lit(False).alias("ahead"))
    copy = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("ahead"))
    places = F.when(F.col("before").isNull(), F.array(place)).otherwise(F.array(place, copy))
    return (
        docs.join(F.broadcast(heads), is_head, "left")
        .select("doc_id", "text", "text_hash", F.explode(places).alias("place"))
        .select("doc_id", "text", "text_hash", "place.bucket", "place.ahead")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "ahead", F.col("doc_id").asc_nulls_first(), "text_hash")
        .drop("text_hash")
    )
