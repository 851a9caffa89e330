"""Word statistics jobs over the ``article_lines`` table of a folder.

Instead of that folder, every job also takes plain-text folders, as a mapping from
language tag to path: ``{"en": "/data/en", "fi": "/data/fi"}``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.functions.text import LENIENT, RULES_BY_TAG
from nordlys.operators import word_index as I
from nordlys.operators import words as W
from nordlys.sources.articles import read_article_lines_from
from nordlys.sources.tables import fresh_dir, job_dir, read_back, write_table

Tables = str | Mapping[str, str]


def _lines(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_article_lines_from(spark, tables, ["lang", "text"])


def _counts(spark: SparkSession, tables: Tables, mode: str = LENIENT, language: str | None = None) -> DataFrame:
    """Word counts; with ``language``, only that language's lines are read and tokenized."""
    rules = RULES_BY_TAG
    if language is not None:
        rules = {tag: r for tag, r in RULES_BY_TAG.items() if r.language == language}
    return W.word_counts(_lines(spark, tables), mode, rules)


def corpus_line_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Lines per language, empty and repeated lines included."""
    lines = read_article_lines_from(spark, tables, ["lang"])
    return lines.groupBy("lang").agg(F.count(F.lit(1)).alias("lines"))


def words_lenient(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per valid word occurrence after deleting characters outside the alphabet."""
    return W.words(_lines(spark, tables), "lenient")


def words_strict(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per valid word occurrence, discarding tokens with characters outside the alphabet."""
    return W.words(_lines(spark, tables), "strict")


def word_counts(spark: SparkSession, tables: Tables, mode: str = LENIENT) -> DataFrame:
    """Frequency and length of every valid word per language (lenient or strict cleaning)."""
    return _counts(spark, tables, mode)


def word_counts_by_mode(spark: SparkSession, tables: Tables) -> DataFrame:
    """Lenient and strict counts of every word side by side."""
    return W.word_counts_by_mode(_lines(spark, tables))


def word_totals(spark: SparkSession, tables: Tables, mode: str = LENIENT) -> DataFrame:
    """Total and distinct valid words per language."""
    return W.word_totals(_counts(spark, tables, mode))


def word_length_distribution(spark: SparkSession, tables: Tables) -> DataFrame:
    """How word lengths are spread in each language (lenient words)."""
    return W.word_length_distribution(_counts(spark, tables))


def word_pairs_top(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    """The most frequent pairs of neighbouring words of each language (lenient words)."""
    return W.top_pairs(W.adjacent_pairs(_lines(spark, tables)), k).select(
        "language", "first", "second", "count"
    )


def words_top(spark: SparkSession, tables: Tables, language: str = "English", k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of one language; ties by word."""
    return W.words_top(_counts(spark, tables, language=language), language, k)


def words_top_of_length(
    spark: SparkSession, tables: Tables, language: str = "Finnish", length: int = 5, k: int = 5
) -> DataFrame:
    """The ``k`` most frequent words of one language with an exact length."""
    return W.words_top_of_length(_counts(spark, tables, language=language), language, length, k)


def word_longest_frequent(spark: SparkSession, tables: Tables, min_count: int = 150) -> DataFrame:
    """The longest word whose count over both languages reaches ``min_count``."""
    return W.word_longest_frequent(_counts(spark, tables), min_count)


def word_longest_frequent_prefiltered(
    spark: SparkSession, tables: Tables, min_count: int = 150, min_per_language: int = 75
) -> DataFrame:
    """As word_longest_frequent, but a language's count enters the total only from ``min_per_language``."""
    return W.word_longest_frequent(_counts(spark, tables), min_count, min_per_language)


def word_mean_length(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean word length per language over all occurrences, rounded half up to 2 places."""
    return W.word_mean_length(_counts(spark, tables))


def word_counts_build(
    spark: SparkSession, tables: Tables, mode: str = LENIENT, out_dir: str | None = None
) -> DataFrame:
    """Write the word count table by language as a new atomic version and return it."""
    out = out_dir or job_dir(spark, f"word_counts_{mode}")
    counts = _counts(spark, tables, mode).select(*W.WORD_COUNT_COLUMNS)
    return read_back(counts, write_table(counts, out, ["language"]))


def word_statistics_report(spark: SparkSession, tables: Tables, out_dir: str | None = None) -> DataFrame:
    """Word counts built once, then the five word questions as answer rows.

    The counts are written as a table below the shared folder and every answer reads that
    table, so the text is tokenized exactly once and a lost executor never re-tokenizes.
    """
    counts = word_counts_build(spark, tables, LENIENT, out_dir)
    return W.word_statistics(counts)


def word_distinct_approx(spark: SparkSession, tables: Tables) -> DataFrame:
    """HyperLogLog estimate of the distinct valid words per language."""
    return W.distinct_words_estimate(W.words(_lines(spark, tables), LENIENT))


def words_top_approx(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    """Up to ``k`` most frequent words of every language, estimated with a mergeable
    frequent-items sketch (for corpora too large to count every word exactly)."""
    return W.approx_top_words(W.words(_lines(spark, tables), LENIENT), k)


def word_index_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write an index of the articles by language as a new atomic version and return it: for
    every word, the files and lines in which it occurs."""
    index = I.word_index(read_article_lines_from(spark, tables_dir, I.LINE_COLUMNS))
    return read_back(index, write_table(index, out_dir or job_dir(spark, "word_index"), ["language"]))


DEFAULT_SEARCHES = (
    ("English", "official website"),
    ("English", "further reading about new pages"),
    ("Finnish", "kirjallisuutta ja lähteet"),
)


def article_search(
    spark: SparkSession, tables_dir: str, searches: Sequence[tuple[str, str]] = DEFAULT_SEARCHES, k: int = 10
) -> DataFrame:
    """The ``k`` article files that fit each search text of a language best."""
    return I.search_files(read_article_lines_from(spark, tables_dir, ["lang", "file_name", "text"]), searches, k)


def word_corrections(spark: SparkSession, tables: Tables, min_length: int = 5, ratio: int = 100) -> DataFrame:
    """Words that are one character off a word at least ``ratio`` times as frequent, with that word."""
    counts = _counts(spark, tables).select("language", "word", "count")
    counts = read_back(counts, write_table(counts, fresh_dir(spark, "word_corrections")))
    return I.corrections(counts, min_length, ratio)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view named ``article_lines``.

_EN_CLASS = "a-zA-Z\\-"
_FI_CLASS = "a-zA-ZåäöÅÄÖ\\-"


def _words_sql(strict: bool, keep: str = "") -> str:
    def clean(cls: str) -> str:
        if strict:
            return f"lower(CASE WHEN regexp_matches(token, '[^{cls}]') THEN '' ELSE token END)"
        return f"lower(regexp_replace(token, '[^{cls}]', '', 'g'))"

    return f"""
WITH tok AS (SELECT lang, {keep} unnest(string_split(text, ' ')) AS token FROM article_lines),
w AS (
  SELECT {keep} 'English' AS language, {clean(_EN_CLASS)} AS word FROM tok WHERE lang = 'en'
  UNION ALL
  SELECT {keep} 'Finnish' AS language, {clean(_FI_CLASS)} AS word FROM tok WHERE lang = 'fi')
SELECT {keep} word, language FROM w
WHERE length(word) > 0 AND NOT starts_with(word, '-') AND NOT ends_with(word, '-')
  AND strpos(word, '--') = 0
  AND (language = 'English' OR strpos(word, 'wiki') = 0)
  AND (length(word) > 1 OR (language = 'English' AND word IN ('a', 'i')))
"""


WORDS_LENIENT_SQL = _words_sql(strict=False)
WORDS_STRICT_SQL = _words_sql(strict=True)

WORD_COUNTS_SQL = f"""
SELECT language, word, count(*)::BIGINT AS count, length(word)::INTEGER AS word_length
FROM ({WORDS_LENIENT_SQL}) GROUP BY language, word
"""

WORD_COUNTS_STRICT_SQL = f"""
SELECT language, word, count(*)::BIGINT AS count, length(word)::INTEGER AS word_length
FROM ({WORDS_STRICT_SQL}) GROUP BY language, word
"""

CORPUS_LINE_COUNTS_SQL = "SELECT lang, count(*)::BIGINT AS lines FROM article_lines GROUP BY lang"

WORD_COUNTS_BY_MODE_SQL = f"""
SELECT coalesce(l.language, s.language) AS language, coalesce(l.word, s.word) AS word,
  coalesce(l.count, 0)::BIGINT AS lenient_count, coalesce(s.count, 0)::BIGINT AS strict_count
FROM ({WORD_COUNTS_SQL}) l FULL OUTER JOIN ({WORD_COUNTS_STRICT_SQL}) s
  ON l.language = s.language AND l.word = s.word
"""

WORD_TOTALS_SQL = f"""
SELECT language, sum(count)::BIGINT AS words, count(*)::BIGINT AS distinct_words
FROM ({WORD_COUNTS_SQL}) GROUP BY language
"""

WORDS_TOP_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_SQL}) WHERE language = 'English'
ORDER BY count DESC, word ASC LIMIT 10
"""

WORDS_TOP_OF_LENGTH_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_SQL}) WHERE language = 'Finnish' AND word_length = 5
ORDER BY count DESC, word ASC LIMIT 5
"""


def _longest_sql(floor: int) -> str:
    return f"""
SELECT word, max(word_length)::INTEGER AS word_length, sum(count)::BIGINT AS total
FROM ({WORD_COUNTS_SQL}) WHERE count >= {floor}
GROUP BY word HAVING sum(count) >= 150
ORDER BY word_length DESC, word ASC LIMIT 1
"""


WORD_LONGEST_FREQUENT_SQL = _longest_sql(0)
WORD_LONGEST_FREQUENT_PREFILTERED_SQL = _longest_sql(75)

WORD_MEAN_LENGTH_SQL = f"""
SELECT language,
  ((sum(word_length * count)::HUGEINT * 200 + sum(count)) // (2 * sum(count)))::DOUBLE / 100 AS average_word_length
FROM ({WORD_COUNTS_SQL}) GROUP BY language
"""

WORD_STATISTICS_REPORT_SQL = f"""
SELECT 'top_english' AS answer, row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS position,
  word, count::DOUBLE AS value FROM ({WORDS_TOP_SQL})
UNION ALL
SELECT 'top_finnish_5', row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER, word, count::DOUBLE
FROM ({WORDS_TOP_OF_LENGTH_SQL})
UNION ALL
SELECT 'longest', 1, word, total::DOUBLE FROM ({WORD_LONGEST_FREQUENT_SQL})
UNION ALL
SELECT 'mean_length_' || language, 1, NULL, average_word_length FROM ({WORD_MEAN_LENGTH_SQL})
"""


WORD_LENGTH_DISTRIBUTION_SQL = f"""
SELECT language, word_length, count(*)::BIGINT AS distinct_words, sum(count)::BIGINT AS occurrences
FROM ({WORD_COUNTS_SQL}) GROUP BY language, word_length
"""


def _pairs_sql() -> str:
    def tokens(cls: str, lang: str, language: str) -> str:
        return f"""
  SELECT line_id, '{language}' AS language, t.word, t.pos
  FROM article_lines,
       LATERAL (SELECT unnest(w) AS word, generate_subscripts(w, 1) AS pos
                FROM (SELECT string_split(lower(regexp_replace(text, '[^{cls} ]', '', 'g')), ' ') AS w)) t
  WHERE lang = '{lang}'"""

    valid = (
        "length({c}) > 0 AND NOT starts_with({c}, '-') AND NOT ends_with({c}, '-') AND strpos({c}, '--') = 0"
        " AND (language = 'English' OR strpos({c}, 'wiki') = 0)"
        " AND (length({c}) > 1 OR (language = 'English' AND {c} IN ('a', 'i')))"
    )
    return f"""
WITH tok AS ({tokens(_EN_CLASS, 'en', 'English')}
  UNION ALL {tokens(_FI_CLASS, 'fi', 'Finnish')}),
v AS (SELECT * FROM tok WHERE {valid.format(c='word')}),
p AS (SELECT a.language, a.word AS first, b.word AS second
      FROM v a JOIN v b ON a.line_id = b.line_id AND b.pos = a.pos + 1),
c AS (SELECT language, first, second, count(*)::BIGINT AS count FROM p GROUP BY language, first, second)
SELECT language, first, second, count FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY count DESC, first ASC, second ASC) AS n FROM c)
WHERE n <= 10
"""


WORD_PAIRS_TOP_SQL = _pairs_sql()

WORD_INDEX_SQL = f"""
SELECT language, word, file_name, count(*) AS occurrences, list_sort(list_distinct(list(line_no))) AS lines
FROM ({_words_sql(strict=False, keep="file_name, line_no,")}) GROUP BY ALL
"""

ARTICLE_SEARCH_SQL = f"""
WITH w AS ({_words_sql(strict=False, keep="file_name,")}),
q(search, language, word) AS (VALUES
  (1, 'English', 'official'), (1, 'English', 'website'),
  (2, 'English', 'further'), (2, 'English', 'reading'), (2, 'English', 'about'), (2, 'English', 'new'), (2, 'English', 'pages'),
  (3, 'Finnish', 'kirjallisuutta'), (3, 'Finnish', 'ja'), (3, 'Finnish', 'lähteet')),
l AS (SELECT language, file_name, count(*) AS l FROM w GROUP BY ALL),
a AS (SELECT language, count(*) AS files, avg(l) AS mean FROM l GROUP BY ALL),
f AS (SELECT language, file_name, word, count(*) AS f FROM w GROUP BY ALL),
n AS (SELECT language, word, count(*) AS n FROM f GROUP BY ALL),
s AS (
  SELECT search, language, file_name,
    round(sum(ln(1 + (files - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
  FROM q JOIN f USING (language, word) JOIN n USING (language, word) JOIN l USING (language, file_name) JOIN a USING (language)
  GROUP BY ALL)
SELECT search, (row_number() OVER (PARTITION BY search ORDER BY score DESC, file_name))::INT AS position, language, file_name, score
FROM s QUALIFY position <= 10
"""
