"""The word index, article search and word corrections."""

from __future__ import annotations

import pytest
from conftest import assert_same, rows

from nordlys.operators.word_index import corrections, search_files
from nordlys.plans import words as P


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_and_search_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(P.word_index_build(spark, tables), tables, P.WORD_INDEX_SQL)
    assert_same(P.article_search(spark, tables), tables, P.ARTICLE_SEARCH_SQL)


def test_searches_find_only_files_of_their_language(spark):
    # Made-up lines.
    lines = [("en", "en/a", "talo house House"), ("en", "en/b", "house and garden"), ("fi", "fi/a", "talo house"), ("en", "en/c", "")]
    got = search_files(spark.createDataFrame(lines, "lang string, file_name string, text string"), [("English", "Talo, house!"), ("Finnish", "talo"), ("English", "--")], 5)
    assert [(r.search, r.position, r.file_name) for r in got.orderBy("search", "position").collect()] == [(1, 1, "en/a"), (1, 2, "en/b"), (2, 1, "fi/a")]


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: list[tuple], min_length: int, ratio: int) -> list[tuple]:
    out = []
    for language, word, n in counts:
        if len(word) >= min_length:
            fits = [(-m, v) for lang, v, m in counts if lang == language and m >= ratio * n and _one_edit(v, word)]
            if fits:
                out.append((language, word, n, min(fits)[1], -min(fits)[0]))
    return sorted(out)


def test_corrections_equal_comparing_all_words(spark, sf0001):
    table = P.word_counts(spark, sf0001).select("language", "word", "count")
    counts = [tuple(r) for r in table.collect()]
    got = corrections(table, 4, 5)
    assert rows(got) == _expected(counts, 4, 5) != []


def test_corrections_of_made_up_words(spark):
    made = [("their", 140), ("thehir", 1), ("thei", 1), ("their-", 1), ("theiä", 1), ("theirs", 2), ("heir", 150), ("the_r", 1), ("aaaaa", 1), ("aaaa", 100), ("aaab", 100)]
    counts = [(language, word, n) for language in ("English", "Finnish") for word, n in made]
    got = corrections(spark.createDataFrame(counts, "language string, word string, count long"), 5, 100)
    assert rows(got) == _expected(counts, 5, 100)
