"""An index of the words of article files, ranked search, and likely misspellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.functions.text import RULES_BY_TAG
from nordlys.operators.words import words

LINE_COLUMNS = ["lang", "file_name", "line_no", "text"]


def word_index(lines: DataFrame) -> DataFrame:
    """For every language, word and file: its occurrences and the lines that hold it.

    The file is part of the key, so a word that every file uses is spread over as many
    groups as there are files, and none is longer than its file.
    """
    found = words(lines, keep=["file_name", "line_no"])
    return found.groupBy("language", "word", "file_name").agg(
        F.count("*").alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("lines")
    )


def search_files(lines: DataFrame, searches: Sequence[tuple[str, str]], k: int = 10) -> DataFrame:
    """The ``k`` files that fit each search best: search (from 1), position, language,
    file_name, score.

    A search is a language and a text; only files of that language count. Files are scored
    with BM25 (k1 1.2, b 0.75) over the search's distinct words and rounded to 6 decimals;
    equal scores are ordered by file_name, and a file without any of the words is not found.

    All words but the searched ones are counted together, so each task sends on a few rows
    for each of its files.
    """
    spark = lines.sparkSession
    tags = {rules.language: tag for tag, rules in RULES_BY_TAG.items()}
    texts = spark.createDataFrame([(n, tags[language], text) for n, (language, text) in enumerate(searches, 1)], "search int, lang string, text string")
    # As long as the caller's list of searches.
    wanted = words(texts, keep=["search"]).distinct()
    marks = F.broadcast(wanted.select("language", "word").distinct().withColumn("term", F.col("word")))
    counts = words(lines, keep=["file_name"]).join(marks, ["language", "word"], "left").groupBy("language", "file_name", "term").agg(F.count("*").alias("f"))
    of_file = Window.partitionBy("language", "file_name")
    files = counts.withColumn("size", F.sum("f").over(of_file))
    corpus = files.groupBy("language").agg(F.count_distinct("file_name").alias("files"), F.sum("f").alias("words"))
    # One row for each searched word and one for each language.
    holding = F.broadcast(files.where("term IS NOT NULL").groupBy("language", "term").agg(F.count("*").alias("n")))
    known = files.where("term IS NOT NULL").join(holding, ["language", "term"]).join(F.broadcast(corpus), "language")
    rarity = F.log(1 + (F.col("files") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    part = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("size") / (F.col("words") / F.col("files")))
    scored = known.withColumn("part", part).join(F.broadcast(wanted.withColumnRenamed("word", "term")), ["language", "term"])
    scores = scored.groupBy("search", "language", "file_name").agg(F.round(F.sum("part"), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "file_name")
    ranked = scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("search", "position", "language", "file_name", "score")


def _without_one(word: str, gap: str) -> Column:
    """The word with each of its characters in turn replaced by ``gap``."""
    places = F.sequence(F.lit(1), F.length(word))
    return F.transform(places, lambda i: F.concat(F.substring(F.col(word), F.lit(1), i - 1), F.lit(gap), F.substring(F.col(word), i + 1, F.length(word))))


def _keys(kind: str, texts: Column) -> Column:
    return F.transform(texts, lambda t: F.concat(F.lit(kind), t))


def corrections(counts: DataFrame, min_length: int = 5, ratio: int = 100) -> DataFrame:
    """Words that look like misspellings: language, word, count, correction, correction_count.

    A word's correction is the most frequent word of its language that is at least ``ratio``
    times as frequent and differs by one character added, removed or replaced; ties go to the
    first in order. Words shorter than ``min_length`` are not corrected.

    Two such words meet under a shared form: both with the same place blanked, or one of them
    with a character taken out and the other as it is. So no word is compared with all others,
    and only words frequent enough to correct another are looked for.
    """
    rare = F.concat(_keys("=", _without_one("word", "_")), _keys("<", F.array("word")), _keys(">", _without_one("word", "")))
    frequent = F.concat(_keys("=", _without_one("word", "_")), _keys("<", _without_one("word", "")), _keys(">", F.array("word")))
    unsure = counts.where(F.length("word") >= min_length).select("language", "word", "count", F.explode(F.array_distinct(rare)).alias("key"))
    usual = counts.where(F.col("count") >= ratio).select(
        "language", F.col("word").alias("correction"), F.col("count").alias("correction_count"), F.explode(F.array_distinct(frequent)).alias("key")
    )
    near = unsure.join(usual, ["language", "key"]).where((F.col("correction_count") >= F.col("count") * ratio) & (F.col("word") != F.col("correction")))
    best = F.min(F.struct((-F.col("correction_count")).alias("less"), "correction")).alias("best")
    return near.groupBy("language", "word", "count").agg(best).select(
        "language", "word", "count", "best.correction", (-F.col("best.less")).alias("correction_count")
    )
