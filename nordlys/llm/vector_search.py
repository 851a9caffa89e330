"""Exact nearest vectors by inner product, with the three-phase uniform threshold method.

The components of a vector are dealt to four slices, and every slice keeps score lists of
its own, one for each query and block of vectors.

1. Each block takes the vectors at the head of its slices' lists, adds up their scores and
   reports the best totals. The k-th best of all reports is a safe cutoff for the query:
   at least k vectors reach it.
2. The cutoffs go back to every block. A vector whose total reaches the cutoff must reach
   a quarter of it in some slice, so the entries from there on are sufficient.
3. Only for those entries the remaining slice scores are added, which gives exact totals;
   each block returns its best k and Spark ranks them.

Queries and vectors meet as pairs of blocks of a few thousand rows. The pairs are dealt to as
many partitions, so a task needs two blocks at a time and no task sees all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.llm.staging import Workspace

SLICES = 4
_BLOCK = 2048
_MOST_PARTITIONS = 20_000
_PACKED = "block int, width int, ids binary, vectors binary, cutoffs binary"
_LOWEST = -(2**63)


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """id and whole-number components; one row for each id."""
    number = F.transform("vector", lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
        .select("id", F.transform(number, lambda x: F.floor(x * scale)).alias("v"))
        .groupBy("id")
        .agg(F.min("v").alias("v"))
    )


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """id, v and cutoff packed into about ``count`` blocks of rows by hash."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (block, width), part in batch.groupby(["block", batch["v"].str.len()]):
                for i in range(0, len(part), 2 * _BLOCK):
                    some = part[i : i + 2 * _BLOCK]
                    columns = [np.array(some[c].tolist(), np.int64).tobytes() for c in ("id", "v", "cutoff")]
                    yield pd.DataFrame([(block, width, *columns)], columns=["block", "width", "ids", "vectors", "cutoffs"])

    placed = rows.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(count)).cast("int"))
    return placed.repartition("block").sortWithinPartitions("block").mapInPandas(pack, _PACKED)


def _slice_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products by slice, query and vector, as exact whole numbers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    kind = np.float64 if largest * max(1, queries.shape[1]) < 2**53 else object  # Python's integers are exact
    parts = np.array_split(np.arange(queries.shape[1]), SLICES)
    return np.stack([queries[:, p].astype(kind) @ vectors[:, p].astype(kind).T for p in parts])


def _reports(scores: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[list[int]]:
    """Phase 1: the best totals among the heads of the slices' lists, for each query."""
    depth = min(k + 1, len(ids))
    heads = np.concatenate([np.argpartition(-s, depth - 1, axis=1)[:, :depth] for s in scores], axis=1)
    heads.sort(axis=1)
    totals = np.take_along_axis(scores, heads[None], axis=2).sum(0)
    counts = ids[heads] != own[:, None]
    counts[:, 1:] &= heads[:, 1:] != heads[:, :-1]
    return [sorted(map(int, t[c]), reverse=True)[:k] for t, c in zip(totals, counts)]


def _entries(
    scores: np.ndarray, own: np.ndarray, ids: np.ndarray, cutoffs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phases 2 and 3: queries, ids and exact totals of a block's best k at the cutoff or above."""
    query, vector = np.nonzero((scores * SLICES >= cutoffs[:, None]).any(0))
    totals = scores[:, query, vector].sum(0)
    kept = (totals >= cutoffs[query]) & (ids[vector] != own[query])
    query, vector, totals = query[kept], vector[kept], totals[kept].astype(np.int64)
    order = np.lexsort((ids[vector], -totals, query))
    query, vector, totals = query[order], vector[order], totals[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return own[query[best]], ids[vector[best]], totals[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` has id and vector; ``is_query`` is a condition on id that selects the
    queries. A component x counts as floor(scale * x). Returns query_id, rank, vec_id and
    score; ties go to the smaller id, and a query never finds itself. Vectors that are
    null or hold null or non-finite components take no part; of rows that repeat an id
    the smallest vector counts; vectors of different length never meet. Fewer than ``k``
    other rows give a shorter list.
    """
    space = Workspace(vectors.sparkSession, "nearest-vectors")
    rows = space.save(_usable(vectors, scale).withColumn("cutoff", F.lit(_LOWEST)), "rows")
    n, n_queries = rows.select(F.count("*"), F.count_if(is_query)).first()
    query_blocks, base_blocks = (max(1, -(-count // _BLOCK)) for count in (n_queries, n))
    pair = ["block", "base_block", "width"]

    def dealt(blocks: DataFrame) -> DataFrame:
        return blocks.repartition(min(_MOST_PARTITIONS, query_blocks * base_blocks), *pair)

    base = _blocks(rows, base_blocks).select(
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"),
        F.col("block").alias("base_block"),
        "width",
        F.col("ids").alias("base_ids"),
        F.col("vectors").alias("base"),
    )

    def over_pairs(queries: DataFrame, work: Callable, columns: list[str], schema: str) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    own, cutoffs, ids = (np.frombuffer(x, np.int64) for x in (row.ids, row.cutoffs, row.base_ids))
                    q, v = (np.frombuffer(x, np.int64).reshape(-1, row.width) for x in (row.vectors, row.base))
                    yield pd.DataFrame(dict(zip(columns, work(_slice_scores(q, v), own, ids, cutoffs))))

        each_base_block = F.explode(F.sequence(F.lit(0), F.lit(base_blocks - 1))).alias("base_block")
        asked = _blocks(queries, query_blocks).select("*", each_base_block)
        return dealt(asked).join(dealt(base), pair).mapInPandas(run, schema)

    queries = rows.where(is_query)
    reports = over_pairs(
        queries,
        lambda scores, own, ids, _: (own, _reports(scores, own, ids, k)),
        ["id", "best"],
        "id long, best array<long>",
    )
    by_score = Window.partitionBy("id").orderBy(F.desc("cutoff"))
    cutoffs = (
        reports.select("id", F.explode("best").alias("cutoff"))
        .withColumn("place", F.row_number().over(by_score))
        .where(F.col("place") == k)
        .select("id", "cutoff")
    )
    # A query with fewer than k other vectors has no cutoff and takes them all.
    informed = queries.drop("cutoff").join(cutoffs, "id", "left").fillna(_LOWEST, ["cutoff"])
    entries = over_pairs(
        informed,
        lambda scores, own, ids, cutoffs: _entries(scores, own, ids, cutoffs, k),
        ["query_id", "vec_id", "score"],
        "query_id long, vec_id long, score long",
    )
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return entries.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
