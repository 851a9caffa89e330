"""Mixes documents of several sources to target weights, in shards that hold the same mix.

Every source is cut into blocks of documents by hash, and its target says how many blocks
the mix draws from it (all of them once or more, then a part). A splitting tree deals the
draws to output shards: at each node the quotas of the sources are divided between two
halves by a multivariate hypergeometric draw, which is how they would fall if all blocks
were shuffled together. The shards take disjoint runs of every source's permuted blocks,
and rows are shuffled within their shard. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.llm.staging import Workspace

# A prime above any number of draws, so its multiples visit every position once.
_STRIDE = 2_147_483_647
_RANGE_BITS = 24  # a document's place in its source: the first bits of its hash
_STEP_BITS = 12
_EXTRAS = 2


def count_words(text: Column) -> Column:
    """Words of a text between spaces, tabs, line breaks, vertical tabs and form feeds; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Adds ``number`` (from 1, by source, null last) and ``target`` to source and source_size.

    The sources share ``share`` times the sum of all sizes by their weights, which repeat
    in order. No target exceeds ``most`` times its source; what is cut off goes to the
    others by weight. One row for each source.
    """
    everything = Window.partitionBy()
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights)))).cast("double")
    limit = F.col("source_size") * most
    # Sources fill up in the order of limit / weight, so the full ones come first.
    earlier = Window.orderBy(limit / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    pool = F.sum("source_size").over(everything) * share
    level = (pool - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    # From the first source on that does not fill up, all share one level.
    full = limit <= F.col("level") * F.col("weight")
    common = F.min(F.when(~full, F.struct("number_by_limit", "level"))).over(everything)["level"]
    return (
        sizes.withColumn("number", F.row_number().over(by_source))
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("number_by_limit", F.row_number().over(Window.orderBy(limit / F.col("weight"), "number")))
        .withColumn("target", F.least(limit, F.coalesce(common * F.col("weight"), limit)))
        .select("source", "source_size", "number", "target")
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n! for n from 0 on (Stirling's series, moved up by 8)."""

    def series(x: Column) -> Column:
        below = reduce(lambda a, b: a * b, [x - i for i in range(1, 9)])
        return (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) - F.log(below)

    return _let(n.cast("double") + 9.0, series)


def hypergeometric(good: Column, bad: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` items, taken blindly from ``good`` and ``bad`` ones, are good.

    ``chance`` is uniform in [0, 1). The distribution is inverted from its mode outwards,
    over twelve standard deviations, so a draw costs the square root of its size.
    """
    items = F.struct(
        good.cast("double").alias("good"), bad.cast("double").alias("bad"), draws.cast("double").alias("draws"), chance.alias("u")
    )

    def from_mode(v: Column) -> Column:
        some = (v["good"] > 0) & (v["bad"] > 0) & (v["draws"] > 0) & (v["draws"] < v["good"] + v["bad"])
        sure = F.when(v["draws"] > 0, F.least(v["good"], v["draws"])).otherwise(0.0)
        mode = F.floor((v["draws"] + 1) * (v["good"] + 1) / (v["good"] + v["bad"] + 2)).cast("double")
        return F.when(some, _let(mode, lambda m: _invert(v["good"], v["bad"], v["draws"], v["u"], m))).otherwise(sure)

    return _let(items, from_mode).cast("long")


def _invert(good: Column, bad: Column, draws: Column, chance: Column, mode: Column) -> Column:
    """Walks from the mode to both sides until the probabilities passed add up to ``chance``."""

    def choose(n: Column, k: Column) -> Column:
        return log_factorial(n) - log_factorial(k) - log_factorial(n - k)

    total = good + bad
    spread = F.sqrt(draws * good / total * (bad / total)) * 12 + 16

    def step(s: Column, _: Column) -> Column:
        up = s["up"] * (good - s["high"]) * (draws - s["high"]) / ((s["high"] + 1) * (bad - draws + s["high"] + 1))
        down = s["down"] * s["low"] * (bad - draws + s["low"]) / ((good - s["low"] + 1) * (draws - s["low"] + 1))
        found = (
            F.when(s["found"] >= 0, s["found"])
            .when(s["left"] < up, s["high"] + 1)
            .when(s["left"] < up + down, s["low"] - 1)
            .otherwise(-1.0)
        )
        return F.struct(
            (s["high"] + 1).alias("high"),
            (s["low"] - 1).alias("low"),
            up.alias("up"),
            down.alias("down"),
            (s["left"] - up - down).alias("left"),
            found.alias("found"),
        )

    def walk(peak: Column) -> Column:
        start = F.struct(
            mode.alias("high"),
            mode.alias("low"),
            peak.alias("up"),
            peak.alias("down"),
            (chance - peak).alias("left"),
            F.when(chance < peak, mode).otherwise(-1.0).alias("found"),
        )
        steps = F.sequence(F.lit(1), spread.cast("int"))
        return F.aggregate(steps, start, step, lambda s: F.when(s["found"] < 0, mode).otherwise(s["found"]))

    return _let(F.exp(choose(good, mode) + choose(bad, draws - mode) - choose(total, draws)), walk)


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on its arguments."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def split_quotas(quotas: Column, draws: Column, *seed: Column) -> Column:
    """Multivariate hypergeometric draw: how many of ``draws`` fall to each of the quotas."""

    def step(s: Column, quota: Column) -> Column:
        chance = _uniform(*seed, F.size(s["taken"]))
        taken = hypergeometric(quota, s["total"] - quota, s["draws"], chance)
        return F.struct(
            F.concat(s["taken"], F.array(taken)).alias("taken"),
            (s["total"] - quota).alias("total"),
            (s["draws"] - taken).alias("draws"),
        )

    start = F.struct(
        F.array().cast("array<long>").alias("taken"),
        F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b).alias("total"),
        draws.cast("long").alias("draws"),
    )
    return F.aggregate(quotas, start, step, lambda s: s["taken"])


def deal_quotas(root: DataFrame, shards: int, seed: int, space: Workspace) -> DataFrame:
    """The splitting tree: one row of ``quotas`` becomes one row for each of the shards."""
    tree = root.select("quotas", F.lit(0).alias("shard"), F.lit(shards).alias("leaves"))
    for level in range((shards - 1).bit_length()):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        half = F.floor(F.col("leaves") / 2).cast("int")
        draws = F.floor(total * half / F.col("leaves"))
        tree = tree.withColumn("left", split_quotas(F.col("quotas"), draws, F.lit(seed), F.col("shard"), F.col("leaves")))
        rest = F.zip_with("quotas", "left", lambda a, b: a - b)
        left = F.struct(F.col("left").alias("quotas"), "shard", half.alias("leaves"))
        right = F.struct(
            rest.alias("quotas"), (F.col("shard") + half).alias("shard"), (F.col("leaves") - half).alias("leaves")
        )
        whole = F.array(F.struct("quotas", "shard", "leaves"))
        tree = tree.select(F.inline(F.when(F.col("leaves") > 1, F.array(left, right)).otherwise(whole)))
        tree = space.save(tree, f"tree-{level}")
    return tree.select("shard", "quotas")


def _cut_sources(rows: DataFrame, plan: DataFrame, space: Workspace) -> DataFrame:
    """Adds to the plan up to which ``place`` a source's last, partial copy reaches (``cut``),
    and the keys of a few documents behind it that fill the gap to the target (``extras``).

    Each step looks at 4,096 bins of the range that the last step singled out, so one task
    never gets more of a source than its bins.
    """
    cuts = plan.withColumn("cut", F.lit(0)).withColumn("gap", F.col("target") - F.col("copies") * F.col("source_size"))
    for done in range(0, _RANGE_BITS, _STEP_BITS):
        cuts = space.save(cuts, f"cuts-{done}")
        shift = _RANGE_BITS - done - _STEP_BITS
        inside = F.shiftright("place", shift + _STEP_BITS) == F.shiftright("cut", shift + _STEP_BITS)
        bins = (
            rows.join(cuts.select("source", "cut"), rows["source"].eqNullSafe(cuts["source"]))
            .where(inside)
            .groupBy(rows["source"], F.shiftright("place", shift).alias("bin"))
            .agg(F.sum("size").alias("words"))
        )
        sums = bins.withColumn("words", F.sum("words").over(Window.partitionBy("source").orderBy("bin")))
        sums = sums.withColumnRenamed("source", "of")
        found = (
            cuts.join(sums, cuts["source"].eqNullSafe(sums["of"]), "left")
            .groupBy(*[cuts[c] for c in cuts.columns])
            .agg(
                F.coalesce(F.max(F.when(F.col("words") <= F.col("gap"), F.col("words"))), F.lit(0)).alias("used"),
                F.min(F.when(F.col("words") > F.col("gap"), F.col("bin"))).alias("next"),
            )
        )
        end = F.shiftleft(F.shiftright("cut", shift + _STEP_BITS) + 1, shift + _STEP_BITS)
        cuts = found.withColumn("cut", F.coalesce(F.shiftleft("next", shift), end)).withColumn(
            "gap", F.col("gap") - F.col("used")
        )
        cuts = cuts.drop("used", "next")
    # What fits best behind the cut, one document at a time; the gap shrinks quickly.
    cuts = cuts.withColumn("extras", F.array().cast("array<long>"))
    for i in range(_EXTRAS):
        cuts = space.save(cuts, f"extras-{i}")
        fitting = (
            rows.join(cuts.withColumnRenamed("source", "of"), rows["source"].eqNullSafe(F.col("of")))
            .where((F.col("place") >= F.col("cut")) & (F.col("size") <= F.col("gap")) & (F.col("size") > 0))
            .where(~F.array_contains("extras", F.col("key")))
            .groupBy(rows["source"].alias("of"))
            .agg(F.max(F.struct("size", "key")).alias("best"))
        )
        cuts = (
            cuts.join(fitting, cuts["source"].eqNullSafe(fitting["of"]), "left")
            .withColumn("gap", F.col("gap") - F.coalesce("best.size", F.lit(0)))
            .withColumn("extras", F.when(F.col("best").isNull(), F.col("extras")).otherwise(F.array_append("extras", F.col("best.key"))))
            .drop("of", "best")
        )
    return cuts.drop("gap")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 100_000,
    shard_blocks: int = 64,
    seed: int = 1,
) -> DataFrame:
    """The documents that the mix takes, once for each time, with a struct column ``mix``.

    ``mix`` holds the row's shard, its random ``order`` there, its size, and its source's
    source_size and target (see :func:`source_targets`); a column of that name is
    replaced. ``size`` is the number of words. Whole documents are taken, so a source misses
    its target by less than its smallest documents where it has small ones. Documents of
    size 0 go with their block. Equal rows are taken together; null is a source of its own;
    no documents give no rows. Reruns on the same rows take and place the same documents.
    """
    space = Workspace(docs.sparkSession, "mixing")
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", "text") if c in docs.columns])
    measured = docs.select(F.struct(*docs.columns).alias("doc"), "source", size.alias("size"), key.alias("key"))
    measured = measured.withColumn("place", F.shiftrightunsigned("key", 64 - _RANGE_BITS).cast("int"))
    rows = space.save(measured.drop("doc"), "rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (
        source_targets(sizes, weights, share, most)
        .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)).cast("int"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("long"))
    )
    plan = _cut_sources(rows, plan, space)
    last_blocks = F.ceil(F.col("cut") * F.col("blocks") / (1 << _RANGE_BITS))
    plan = space.save(
        plan.withColumn("draws", F.greatest(F.lit(1), F.col("copies") * F.col("blocks") + last_blocks).cast("long")), "plan"
    )
    shards = max(1, -(-(plan.agg(F.sum("draws")).first()[0] or 0) // shard_blocks))
    root = plan.agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "draws"))), lambda x: x["draws"]).alias("quotas"))
    quotas = deal_quotas(root, shards, seed, space).select("shard", F.posexplode("quotas").alias("number", "quota"))
    reached = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    runs = quotas.withColumn("end", reached).where(F.col("quota") > 0)
    positions = space.save(
        runs.select(
            "shard",
            (F.col("number") + 1).alias("of"),
            F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("at"),
        ),
        "positions",
    )
    known = plan.withColumnRenamed("source", "from")
    drawn = measured.join(known, measured["source"].eqNullSafe(known["from"]))
    in_part = (F.col("place") < F.col("cut")) | F.array_contains("extras", F.col("key"))
    times = F.col("copies") + in_part.cast("int")
    block = F.floor(F.col("place") * F.col("blocks") / (1 << _RANGE_BITS))
    draw = F.least(F.col("copy") * F.col("blocks") + block, F.col("draws") - 1)
    drawn = (
        drawn.where(times > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
        .withColumn("at", F.pmod(draw * F.lit(_STRIDE), F.col("draws")))
    )
    placed = drawn.join(positions, (drawn["number"] == positions["of"]) & (drawn["at"] == positions["at"]))
    mix = F.struct(
        "shard", F.xxhash64("key", "copy", F.lit(seed)).alias("order"), "size", "source_size", "target"
    )
    return placed.select("doc.*", mix.alias("mix")) if "mix" not in docs.columns else placed.select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c != "mix"], mix.alias("mix")
    )


def shuffle_shards(mixed: DataFrame) -> DataFrame:
    """Brings every shard of a mix together, in its random order."""
    return mixed.repartition("mix.shard").sortWithinPartitions("mix.shard", "mix.order")


def mix_report(
    sized: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """doc_id, size, source_size, target and taken (the words that the mix takes, repeats
    counted) for every row of doc_id, source and size; equal rows take the same each."""
    sized = Workspace(sized.sparkSession, "mix-report").save(sized.select("doc_id", "source", "size"), "sizes")
    mixed = mix_sources(sized, F.col("size"), weights, share, most)
    taken = (
        sized.withColumns({"taken": F.lit(0).cast("long"), "row": F.lit(1)})
        .unionByName(mixed.select("doc_id", "source", "size", F.col("size").alias("taken"), F.lit(0).alias("row")))
        .groupBy("doc_id", "source", "size")
        .agg(F.sum("taken").alias("taken"), F.sum("row").cast("int").alias("rows"))
        .withColumn("taken", F.floor(F.col("taken") / F.col("rows")))
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    return taken.join(targets, taken["source"].eqNullSafe(targets["of"])).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
