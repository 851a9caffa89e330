"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this many rows, and more than a thousandth of all, is a common one.
COMMON_ROWS = 1_000


def join_counted(rows: DataFrame, lookup: DataFrame, key: list[str], count: str) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one row for each key.

    The column ``count`` of ``lookup`` says how many rows have the key, and is left out of the
    result. Rows of common keys stay where they are and their lookup rows, fewer than a
    thousand, go to all tasks; the others meet by key. Rows without a match are left out.
    Both sides are read more than once, so neither should be costly to compute.
    """
    total, most = lookup.agg(F.sum(count), F.max(count)).first()
    least = max(COMMON_ROWS, (total or 0) // 1000)
    if (most or 0) <= least:
        return rows.join(lookup.drop(count), key)
    common = F.broadcast(lookup.where(F.col(count) > least).drop(count))
    others = lookup.where(F.col(count) <= least).drop(count)
    rest = rows.join(common.select(*key), key, "left_anti").join(others, key)
    return rows.join(common, key).unionByName(rest)
