"""Half-up ratios against Python's decimals, with large counts."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from nordlys.functions.numeric import ratio_half_up


def test_ratio_half_up_is_exact_for_large_counts(spark):
    draw = random.Random(5)
    pairs = [(4_994_999_999, 1_000_000_000), (0, 7), (1, 0)]
    pairs += [(draw.randrange(10**13), draw.randrange(1, 10**12)) for _ in range(500)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", ratio_half_up(F.col("n"), F.col("d")).alias("r"))
    with localcontext() as c:
        c.prec = 60
        for n, d, got in df.collect():
            want = float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if d else None
            assert got == want
