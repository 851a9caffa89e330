"""Labelled training rows for the text classifiers, kept apart from the rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, left_out: int) -> Column:
    """Whether a document is in the fold that training never sees; null ids are."""
    fold = F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
    return F.coalesce(fold == left_out, F.lit(True))


def training_labels(labels: DataFrame, label: str, folds: int, left_out: int) -> DataFrame:
    """doc_id and its 0/1 ``label`` outside the fold ``left_out``; other labels are left out."""
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"), folds, left_out))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, left_out: int, max_rows: int, rare_rows: int = 0
) -> tuple[list[str], list[int]]:
    """At most ``max_rows`` texts of the training folds with their 0/1 label.

    The rows are those with the smallest hash of doc_id, so reruns take the same ones. Up to
    ``rare_rows`` of them are set aside for label 1, which a large table may hardly have.
    Labels other than 0 and 1 and documents without a text are left out. Only these rows
    go to Spark's driver, where the small models are fitted.
    """
    known = training_labels(labels, label, folds, left_out)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if rare_rows:
        rare = known.where("label = 1").orderBy(*order).limit(rare_rows)
        known = rare.unionByName(known.orderBy(*order).limit(max_rows - rare_rows)).distinct()
    else:
        known = known.orderBy(*order).limit(max_rows)
    rows = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(known), "doc_id")
        .select("text", "label")
        .collect()
    )
    rows.sort()
    return [r.text for r in rows], [r.label for r in rows]
