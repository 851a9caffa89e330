"""Exact sums and half-up rounding.

Binary doubles make "round to 2 places" depend on summation order and on how an engine
rounds a double that sits near a half (``1.005``). Sums here run over decimals, and
ratios of integers are rounded with integer arithmetic, so the result is the same on
every cluster size and in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to carry two-decimal money values exactly through a sum.
EXACT_SCALE = 10


def exact_sum(col: Column | str, scale: int = 2) -> Column:
    """Sum of a double column as an exact decimal, rounded half up to ``scale`` places.

    Nulls are skipped; a sum over only nulls is null. Returns a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast(f"decimal(38,{EXACT_SCALE})"))
    return F.round(total, scale).cast("double")


def exact_sum_decimal(col: Column | str) -> Column:
    """Unrounded exact sum as ``decimal(38, 10)``, for ranking totals without ties from noise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(f"decimal(38,{EXACT_SCALE})"))


def ratio_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, as a double.

    Both inputs are non-negative integers; a zero denominator gives null.
    """
    scale = 10**places
    n = numerator.cast("decimal(38,0)")
    d = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0))
    # Integer division: a decimal quotient would be rounded before it is cut off.
    units = F.call_function("div", n * F.lit(2 * scale) + d, d * F.lit(2))
    return units.cast("double") / F.lit(float(scale))


def case_when(branches: list[tuple[Column, object]], default: object = None) -> Column:
    """First matching branch wins, else ``default``."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d
