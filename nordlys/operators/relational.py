"""Generic building blocks shared by the workloads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
# Up to this many keys, a lookup becomes one scan predicate that Parquet can use.
PREDICATE_KEY_LIMIT = 64


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order; planned as a per-partition top-k."""
    return df.orderBy(*order).limit(k)


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """At most one row: the first in ``order`` (give a tiebreak for a fixed answer)."""
    return top_k(df, order, 1)


def keep_extreme(df: DataFrame, by: Sequence[str], measure: str, largest: bool = True) -> DataFrame:
    """Every row at its group's maximum (or minimum) of ``measure``; ties are all kept.

    ``rank() == 1`` lets Spark insert a partial group limit before the shuffle, so only
    the candidate rows of each group travel.
    """
    order = F.col(measure).desc() if largest else F.col(measure).asc()
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def count_rows_at_most(df: DataFrame, limit: int) -> int:
    """Number of rows of ``df``, counting no further than ``limit + 1``."""
    return df.limit(limit + 1).count()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Larger inputs are left to Spark's shuffle join (and adaptive skew handling).
    """
    if count_rows_at_most(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def keys_frame(spark: SparkSession, key_cols: Sequence[str], keys: Iterable[Sequence], schema: str) -> DataFrame:
    """A distinct table of lookup keys built from a caller's list."""
    rows = [tuple(k) for k in keys]
    return spark.createDataFrame(rows, schema).dropDuplicates(list(key_cols))


def lookup_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    keys: Sequence[Sequence],
    key_schema: str,
) -> DataFrame:
    """Rows of ``df`` whose composite key is in ``keys`` (repeats and misses allowed).

    A short list becomes one OR-of-equalities predicate, which Spark pushes into the
    Parquet scan; a long list becomes a semi-join against the distinct keys, broadcast
    when its size is checked to be small.
    """
    distinct = list(dict.fromkeys(tuple(k) for k in keys))
    if not distinct:
        return df.limit(0)
    if len(distinct) <= PREDICATE_KEY_LIMIT:
        preds = [
            reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in zip(key_cols, key)])
            for key in distinct
        ]
        return df.where(reduce(lambda a, b: a | b, preds))
    spark = df.sparkSession
    keyed = keys_frame(spark, key_cols, distinct, key_schema)
    return df.join(broadcast_if_small(keyed), list(key_cols), "left_semi")


def filter_by_scalar(df: DataFrame, one_row: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns equal those of a one-row result.

    The one-row side is broadcast: its size is fixed at one row, so no count is needed.
    """
    return df.join(F.broadcast(one_row.select(*on).limit(1)), list(on), "left_semi")


# Rows of one key from which a lookup stops gathering them in one task.
FREQUENT_ROWS = 100_000


def join_lookup(rows: DataFrame, lookup: DataFrame, on: str, frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one row for each value of ``on``.

    Values that very many rows share are joined where the rows are: their lookup rows go to
    all tasks. These are the thousand most frequent values with more than ``frequent_rows``
    rows; any other value has less than a thousandth of all rows. ``rows`` is read more than
    once, so give a written table. Rows without a match are left out.
    """
    counts = rows.groupBy(on).count().where(F.col("count") > frequent_rows)
    frequent = [r[0] for r in counts.orderBy(F.desc("count")).limit(1000).select(on).collect() if r[0] is not None]
    if not frequent:
        return rows.join(lookup, on)
    often = F.col(on).isin(frequent)
    return rows.where(often).join(F.broadcast(lookup.where(often)), on).unionByName(rows.where(~often).join(lookup, on))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
