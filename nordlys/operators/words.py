"""Word extraction and word statistics over lines of article text.

Lines are cut into tokens once (``explode`` of a split, inside the JVM); each language
tag selects its own rules through a ``CASE`` on the tag, so a mixed table of English and
Finnish lines is tokenized in a single pass. All statistics read the per-language word
count table, whose aggregation is partially done before the shuffle, so a hot word such
as "the" never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.functions.numeric import ratio_half_up
from nordlys.functions.text import (
    LENIENT,
    RULES_BY_TAG,
    STRICT,
    LanguageRules,
    clean_line,
    is_valid_word,
    split_tokens,
    strip_foreign,
)
from nordlys.operators.relational import top_k

WORD_COUNT_COLUMNS = ["language", "word", "count", "word_length"]


def _by_tag(rules_by_tag: Mapping[str, LanguageRules], build) -> Column:
    expr = None
    for tag, rules in rules_by_tag.items():
        cond = F.col("lang") == F.lit(tag)
        value = build(rules)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def words(
    lines: DataFrame,
    mode: str = LENIENT,
    rules_by_tag: Mapping[str, LanguageRules] = RULES_BY_TAG,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per valid word occurrence: word, language and the columns of ``keep``.

    ``lenient`` deletes characters outside the language's alphabet and the hyphen;
    ``strict`` discards a token holding any such character. Each line is cleaned once
    and then split; the validity filter reads the exploded column, so Spark cannot push
    it below the split and re-run the cleaning for every check.
    """
    cleaned = _by_tag(rules_by_tag, lambda r: clean_line(F.col("text"), r, mode))
    tok = lines.where(F.col("lang").isin(*rules_by_tag)).select(
        "lang", *keep, F.explode(split_tokens(cleaned)).alias("word")
    )
    valid = _by_tag(rules_by_tag, lambda r: is_valid_word(F.col("word"), r))
    language = _by_tag(rules_by_tag, lambda r: F.lit(r.language))
    return tok.where(valid).select("word", language.alias("language"), *keep)


def adjacent_pairs(
    lines: DataFrame, mode: str = LENIENT, rules_by_tag: Mapping[str, LanguageRules] = RULES_BY_TAG
) -> DataFrame:
    """One row per pair of neighbouring tokens of a line that are both valid words:
    language, first, second. Pairs are formed inside each line only (token i with token
    i + 1), so the work grows linearly with the text."""

    def pairs_for(rules: LanguageRules) -> Column:
        toks = split_tokens(clean_line(F.col("text"), rules, mode))
        n = F.size(toks) - 1
        zipped = F.zip_with(
            F.slice(toks, 1, n), F.slice(toks, 2, n), lambda a, b: F.struct(a.alias("first"), b.alias("second"))
        )
        return F.filter(zipped, lambda p: is_valid_word(p["first"], rules) & is_valid_word(p["second"], rules))

    language = _by_tag(rules_by_tag, lambda r: F.lit(r.language))
    return lines.where(F.col("lang").isin(*rules_by_tag)).select(
        language.alias("language"), F.inline(_by_tag(rules_by_tag, pairs_for))
    )


def top_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of every language; ties by first, then second word."""
    counts = pairs.groupBy("language", "first", "second").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("language").orderBy(F.col("count").desc(), F.col("first").asc(), F.col("second").asc())
    return counts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def count_words(word_rows: DataFrame) -> DataFrame:
    """Frequency and length (in characters) of every word per language."""
    return (
        word_rows.groupBy("language", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("word_length", F.length("word"))
        .select(*WORD_COUNT_COLUMNS)
    )


def word_counts(
    lines: DataFrame, mode: str = LENIENT, rules_by_tag: Mapping[str, LanguageRules] = RULES_BY_TAG
) -> DataFrame:
    return count_words(words(lines, mode, rules_by_tag))


def word_counts_by_mode(lines: DataFrame, rules_by_tag: Mapping[str, LanguageRules] = RULES_BY_TAG) -> DataFrame:
    """Lenient and strict counts side by side, from one tokenizing pass.

    A token survives the strict rule only when it has no foreign character, and then its
    strict word equals its lenient word. Each line is cleaned leniently once; zipping the
    cleaned tokens with the raw ones marks a token as strict-valid when cleaning removed
    nothing from it (equal lengths).
    """
    stripped = _by_tag(rules_by_tag, lambda r: F.lower(strip_foreign(F.col("text"), r, keep_spaces=True)))
    pairs = F.zip_with(
        split_tokens(stripped),
        split_tokens(F.col("text")),
        lambda w, t: F.struct(w.alias("word"), (F.length(w) == F.length(t)).alias("pure")),
    )
    tok = lines.where(F.col("lang").isin(*rules_by_tag)).select("lang", F.inline(pairs))
    valid = _by_tag(rules_by_tag, lambda r: is_valid_word(F.col("word"), r))
    language = _by_tag(rules_by_tag, lambda r: F.lit(r.language))
    return (
        tok.where(valid)
        .groupBy(language.alias("language"), "word")
        .agg(
            F.count(F.lit(1)).alias("lenient_count"),
            F.count_if(F.col("pure")).alias("strict_count"),
        )
    )


def word_length_distribution(counts: DataFrame) -> DataFrame:
    """Per language and word length: distinct words and their occurrences."""
    return counts.groupBy("language", "word_length").agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum("count").cast("bigint").alias("occurrences"),
    )


def word_totals(counts: DataFrame) -> DataFrame:
    """Total and distinct words per language."""
    return counts.groupBy("language").agg(
        F.sum("count").cast("bigint").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def words_top(counts: DataFrame, language: str = "English", k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of a language; ties by word ascending."""
    return top_k(
        counts.where(F.col("language") == language),
        [F.col("count").desc(), F.col("word").asc()],
        k,
    ).select("word", "count")


def words_top_of_length(counts: DataFrame, language: str = "Finnish", length: int = 5, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of a language with exactly ``length`` characters."""
    return words_top(counts.where(F.col("word_length") == length), language, k)


def word_longest_frequent(counts: DataFrame, min_count: int = 150, min_per_language: int = 0) -> DataFrame:
    """The longest word whose count over all languages reaches ``min_count``.

    ``min_per_language`` drops a language's count below that floor before summing; 0
    keeps every count (the exact answer).
    """
    kept = counts.where(F.col("count") >= min_per_language) if min_per_language > 0 else counts
    totals = kept.groupBy("word").agg(
        F.max("word_length").alias("word_length"), F.sum("count").cast("bigint").alias("total")
    )
    return top_k(
        totals.where(F.col("total") >= min_count),
        [F.col("word_length").desc(), F.col("word").asc()],
        1,
    ).select("word", "word_length", "total")


def word_mean_length(counts: DataFrame) -> DataFrame:
    """Mean length over word occurrences per language, rounded half up to 2 decimals."""
    return counts.groupBy("language").agg(
        ratio_half_up(F.sum(F.col("word_length") * F.col("count")), F.sum("count")).alias("average_word_length")
    )


def word_statistics(counts: DataFrame) -> DataFrame:
    """The five word questions as rows of answer, position, word and value.

    Every branch reads the same word counts; Spark reuses their shuffle, so the text is
    tokenized and counted once.
    """

    def ranked(df: DataFrame, answer: str, k: int) -> DataFrame:
        w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
        return df.select(
            F.lit(answer).alias("answer"),
            F.row_number().over(w).cast("int").alias("position"),
            "word",
            F.col("count").cast("double").alias("value"),
        ).where(F.col("position") <= k)

    top_en = ranked(words_top(counts, "English", 10), "top_english", 10)
    top_fi = ranked(words_top_of_length(counts, "Finnish", 5, 5), "top_finnish_5", 5)
    longest = word_longest_frequent(counts, 150).select(
        F.lit("longest").alias("answer"),
        F.lit(1).alias("position"),
        "word",
        F.col("total").cast("double").alias("value"),
    )
    means = word_mean_length(counts).select(
        F.concat(F.lit("mean_length_"), F.col("language")).alias("answer"),
        F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("word"),
        F.col("average_word_length").alias("value"),
    )
    return top_en.unionByName(top_fi).unionByName(longest).unionByName(means)


def distinct_words_estimate(word_rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct words per language: sketches merge map-side, so
    no distinct word list is ever shuffled."""
    return word_rows.groupBy("language").agg(
        F.approx_count_distinct("word", relative_sd).cast("bigint").alias("distinct_estimate")
    )


# Items tracked by the frequent-items sketch: its count error is about 3.5 / 16,384 of a
# language's word total, so ranks near the k-th word are off by at most about 0.05%.
TOP_WORDS_TRACKED = 16_384


def approx_top_words(word_rows: DataFrame, k: int = 10, tracked: int = TOP_WORDS_TRACKED) -> DataFrame:
    """Up to ``k`` most frequent words of every language with estimated counts.

    Each task summarises its words in a bounded frequent-items sketch (``approx_top_k``)
    and Spark merges the sketches, so neither the vocabulary nor a hot word's rows are
    ever shuffled or gathered in one place.
    """
    top = word_rows.groupBy("language").agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select("language", F.inline("_top")).select(
        "language", F.col("item").alias("word"), F.col("count").alias("estimated_count")
    )


__all__ = [
    "LENIENT",
    "adjacent_pairs",
    "approx_top_words",
    "top_pairs",
    "STRICT",
    "WORD_COUNT_COLUMNS",
    "count_words",
    "distinct_words_estimate",
    "word_counts",
    "word_counts_by_mode",
    "word_longest_frequent",
    "word_mean_length",
    "word_statistics",
    "word_totals",
    "words",
    "words_top",
    "words_top_of_length",
]
