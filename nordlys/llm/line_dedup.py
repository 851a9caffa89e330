"""Deletes repeated runs of lines with a distributed suffix array.

Lines become numbers, so a document is a sequence of line ids and every line starts a
suffix. Prefix doubling sorts the suffixes: ranks by the first line give ranks by two
lines, those by four, and so on, each round one sort of distinct rank pairs. Suffixes that
agree in their first n lines then form an interval of the suffix array whose longest common
prefix is n or more; two overlapping rank blocks name the interval of any n. An interval with several
members is a repeated run: its first member in document order stays, the lines of the
others are deleted.

Only runs of at least ``min_words`` words count. Any such run is the union of its shortest
parts with that many words (one that starts and one that ends at each line), so the ranks
need to tell apart no more lines than the longest such part, whatever the length of the
repeated runs and of the documents. Lines that occur once cannot be in a repeated run
and leave before the first round. Lines and runs that very many documents share are looked up
where they are instead of meeting in one task. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.llm.common_keys import join_counted
from nordlys.llm.mixing import count_words
from nordlys.llm.staging import Workspace, free_name

_DOC = ["doc_id", "text_key"]  # rows that agree in both are one document
_RUN = [*_DOC, "run"]


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: their number in the text, place among such lines, words and hashes."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text")))
    with_words = F.filter(numbered, lambda x: x["text"].rlike(r"[^\x20\x09-\x0D]"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(with_words).alias("at", "of")).select(
        *_DOC,
        "at",
        "of.line",
        count_words(F.col("of.text")).alias("words"),
        F.xxhash64("of.text").alias("hash"),
        F.xxhash64(F.lit(1), "of.text").alias("hash2"),
    )


def _repeated_stretches(lines: DataFrame, ids: DataFrame, min_words: int) -> DataFrame:
    """One row for each unbroken stretch of repeated lines with enough words.

    ``ids`` has hash, hash2, rank and ``n``, the number of such lines. The result's
    ``lines`` lists line, rank, and the length in lines of the shortest parts with
    ``min_words`` words that start (``ahead``) and end (``back``) at the line, if any.
    """
    known = join_counted(lines, ids, ["hash", "hash2"], "n").drop("hash", "hash2")
    in_doc = Window.partitionBy(*_DOC).orderBy("at")
    run = Window.partitionBy(*_RUN)
    start = F.col("end") - F.col("words")
    ahead, back = run.orderBy("start").rangeBetween(0, min_words - 1), run.orderBy("end").rangeBetween(1 - min_words, 0)
    return (
        known.repartition(*_DOC)
        .dropDuplicates([*_DOC, "at"])
        .withColumn("run", F.col("at") - F.row_number().over(in_doc))
        .withColumn("end", F.sum("words").over(run.orderBy("at")))
        .withColumn("start", start)
        .withColumn("total", F.sum("words").over(run))
        .where(F.col("total") >= min_words)
        .withColumn(
            "ahead",
            F.when(F.max("end").over(ahead) - F.col("start") >= min_words, F.max("at").over(ahead) - F.col("at") + 1),
        )
        .withColumn(
            "back",
            F.when(F.col("end") - F.min("start").over(back) >= min_words, F.col("at") - F.min("at").over(back) + 1),
        )
        .groupBy(*_RUN)
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "line", "rank", "ahead", "back"))).alias("lines"),
            F.max(F.greatest("ahead", "back")).alias("longest"),
        )
        .withColumn("ranks", F.col("lines.rank"))
    )


def _parts(stretches: DataFrame, size: int) -> DataFrame:
    """The shortest parts of ``size`` to ``2 * size - 1`` lines, named by the ranks of their
    first and last ``size`` lines."""

    def part(first: Column, length: Column) -> Column:
        return F.struct(
            length.alias("length"),
            F.get("ranks", first).alias("head"),
            F.get("ranks", first + length - size).alias("tail"),
            F.get("lines", first)["line"].alias("from"),
            F.get("lines", first + length - 1)["line"].alias("to"),
        )

    starting = F.transform("lines", lambda x, i: part(i, x["ahead"]))
    ending = F.transform("lines", lambda x, i: part(i - x["back"] + 1, x["back"]))
    fitting = F.filter(
        F.array_distinct(F.concat(starting, ending)), lambda p: (p["length"] >= size) & (p["length"] < 2 * size)
    )
    return stretches.select(*_DOC, F.inline(fitting))


def _double(stretches: DataFrame, size: int, space: Workspace) -> DataFrame:
    """Ranks by the first ``2 * size`` lines of every suffix, from those by ``size`` lines."""
    pair = F.transform(
        "ranks",
        lambda r, i: F.struct(r.alias("head"), F.coalesce(F.get("ranks", i + size), F.lit(0)).alias("tail")),
    )
    pairs = stretches.select(*_RUN, F.posexplode(pair).alias("i", "pair")).select(*_RUN, "i", "pair.*")
    # The ids rise with the sorted pairs, so they rank the suffixes.
    ranks = pairs.groupBy("head", "tail").agg(F.count("*").alias("n")).orderBy("head", "tail")
    ranks = space.save(ranks.withColumn("rank", F.monotonically_increasing_id() + 1), f"ranks-{2 * size}")
    renamed = join_counted(pairs, ranks, ["head", "tail"], "n").groupBy(*_RUN).agg(F.sort_array(F.collect_list(F.struct("i", "rank"))))
    ranked = renamed.toDF("of_doc", "of_text", "of_run", "new")
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    return stretches.join(ranked, same & (F.col("run") == F.col("of_run"))).select(
        *_RUN, "lines", "longest", F.col("new.rank").alias("ranks")
    )


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, text_key (hash of the text) and ``cuts``: the runs of line numbers (from, to)
    to delete, in order, for every document that has some."""
    space = Workspace(docs.sparkSession, "line-dedup")
    lines = space.save(_lines(docs), "lines")
    repeated = lines.groupBy("hash", "hash2").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    ids = space.save(repeated.select("hash", "hash2", "n", (F.monotonically_increasing_id() + 1).alias("rank")), "line-ids")
    stretches = space.save(_repeated_stretches(lines, ids, min_words), "stretches-1")
    longest = stretches.agg(F.max("longest")).first()[0] or 0
    size, parts = 1, _parts(stretches, 1)
    while 2 * size <= longest:
        longer = stretches.where(F.col("longest") >= 2 * size)
        stretches = space.save(_double(longer, size, space), f"stretches-{2 * size}")
        size *= 2
        parts = parts.unionByName(_parts(stretches, size))
    place = F.struct(*_DOC, "from")
    name = ["length", "head", "tail"]
    intervals = parts.groupBy(*name).agg(F.min(place).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    later = join_counted(parts, space.save(intervals, "intervals"), name, "n").where(place > F.col("first"))
    in_doc = Window.partitionBy(*_DOC).orderBy("line")
    return (
        later.select(*_DOC, F.explode(F.sequence("from", "to")).alias("line"))
        .repartition(*_DOC)
        .dropDuplicates([*_DOC, "line"])
        .withColumn("cut", F.col("line") - F.row_number().over(in_doc))
        .groupBy(*_DOC, "cut")
        .agg(F.min("line").alias("from"), F.max("line").alias("to"))
        .groupBy(*_DOC)
        .agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("cuts"))
    )


def delete_repeated_lines(docs: DataFrame, min_words: int = 50, into: str = "deleted_lines") -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text``, and their number of lines in ``into``.

    A run has ``min_words`` words or more and also stands earlier, in order of doc_id
    (nulls first), hash of the text and line; lines must be equal to the character. Every
    row stays: a text whose lines are all repeated becomes empty, null stays null. Rows
    with the same doc_id and text count as one document and stay equal. Where a run
    overlaps its own copy, one copy of each line is left. Other columns do not change; one that
    has the name ``into`` is replaced.
    """
    key, of, own, found = (free_name(docs, c) for c in ("key", "of", "own", "cuts"))
    cuts = repeated_lines(docs, min_words).toDF(of, own, found)
    keyed = docs.withColumn(key, F.xxhash64("text"))
    joined = keyed.join(cuts, keyed["doc_id"].eqNullSafe(cuts[of]) & (keyed[key] == cuts[own]), "left")
    lines = F.split("text", "\n")
    # The kept lines lie before, between and after the cuts.
    kept = F.transform(
        F.sequence(F.lit(0), F.size(found)),
        lambda i: F.slice(
            lines,
            F.coalesce(F.get(found, i - 1)["to"], F.lit(-1)) + 2,
            F.coalesce(F.get(found, i)["from"], F.size(lines)) - F.coalesce(F.get(found, i - 1)["to"], F.lit(-1)) - 1,
        ),
    )
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n"))
    deleted = F.aggregate(F.coalesce(found, F.array()), F.lit(0), lambda n, c: n + c["to"] - c["from"] + 1)
    return (
        joined.withColumn(into, F.when(F.col(found).isNull(), 0).otherwise(deleted))
        .withColumn("text", text)
        .select(*docs.columns, *([] if into in docs.columns else [into]))
    )
