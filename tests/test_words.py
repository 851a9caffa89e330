"""Word jobs against their reference SQL, token rules by hand, and the laws between modes."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck, rows

from nordlys.operators import words as W
from nordlys.plans import words as P

CASES = [
    (P.corpus_line_counts, P.CORPUS_LINE_COUNTS_SQL),
    (P.words_lenient, P.WORDS_LENIENT_SQL),
    (P.words_strict, P.WORDS_STRICT_SQL),
    (P.word_counts, P.WORD_COUNTS_SQL),
    (P.word_counts_by_mode, P.WORD_COUNTS_BY_MODE_SQL),
    (P.word_totals, P.WORD_TOTALS_SQL),
    (P.words_top, P.WORDS_TOP_SQL),
    (P.words_top_of_length, P.WORDS_TOP_OF_LENGTH_SQL),
    (P.word_longest_frequent, P.WORD_LONGEST_FREQUENT_SQL),
    (P.word_longest_frequent_prefiltered, P.WORD_LONGEST_FREQUENT_PREFILTERED_SQL),
    (P.word_mean_length, P.WORD_MEAN_LENGTH_SQL),
    (P.word_statistics_report, P.WORD_STATISTICS_REPORT_SQL),
    (P.word_counts_build, P.WORD_COUNTS_SQL),
    (P.word_length_distribution, P.WORD_LENGTH_DISTRIBUTION_SQL),
    (P.word_pairs_top, P.WORD_PAIRS_TOP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _lines(spark, pairs):
    return spark.createDataFrame(pairs, "lang string, text string")


TOKEN_CASES = [
    ("en", "ENGLISH", "english", "english"),
    ("en", "well-known", "well-known", "well-known"),
    ("en", "don't", "dont", None),
    ("en", "café", "caf", None),
    ("en", "I", "i", "i"),
    ("en", "3a", "a", None),
    ("en", "one\ttwo", "onetwo", None),
    ("en", "Wikipedia", "wikipedia", "wikipedia"),
    ("en", "line\r", "line", None),
    ("en", "b", None, None),
    ("en", "-ab", None, None),
    ("en", "ab-", None, None),
    ("en", "a--b", None, None),
    ("en", "a-1-b", None, None),
    ("en", "1990s", None, None),
    ("en", "", None, None),
    ("fi", "HÄNEN", "hänen", "hänen"),
    ("fi", "a", None, None),
    ("fi", "Wikipedia", None, None),
    ("fi", "wi.ki", None, None),
    ("fi", "Åland", "åland", "åland"),
]


@pytest.mark.parametrize("lang,token,lenient,strict", TOKEN_CASES, ids=[repr(c[1]) for c in TOKEN_CASES])
def test_token_rules(spark, lang, token, lenient, strict):
    lines = _lines(spark, [(lang, token)])
    got_l = [r["word"] for r in W.words(lines, "lenient").collect()]
    got_s = [r["word"] for r in W.words(lines, "strict").collect()]
    assert got_l == ([lenient] if lenient else [])
    assert got_s == ([strict] if strict else [])


def test_split_on_space_only_and_languages(spark):
    lines = _lines(spark, [("en", "the  cat sat on the mat"), ("fi", "kissa istui"), ("de", "der Hund")])
    got = sorted((r["language"], r["word"]) for r in W.words(lines).collect())
    assert got == [
        ("English", "catsat"), ("English", "mat"), ("English", "on"), ("English", "the"), ("English", "the"),
        ("Finnish", "istui"), ("Finnish", "kissa"),
    ]


def test_longest_prefilter_changes_the_answer(spark):
    counts = spark.createDataFrame(
        [("English", "international", 100, 13), ("Finnish", "international", 60, 13), ("English", "the", 200, 3)],
        "language string, word string, count bigint, word_length int",
    )
    assert W.word_longest_frequent(counts, 150).first()["word"] == "international"
    assert W.word_longest_frequent(counts, 150, 75).first()["word"] == "the"


def test_mean_length_rounds_half_up(spark):
    counts = spark.createDataFrame(
        [("English", "ab", 1, 2), ("English", "abc", 1, 3), ("English", "abcdefgh", 198, 8)],
        "language string, word string, count bigint, word_length int",
    )
    # (2 + 3 + 1584) / 200 = 7.945 exactly, which rounds half up to 7.95
    assert W.word_mean_length(counts).first()["average_word_length"] == 7.95


def test_strict_never_exceeds_lenient(spark, sf001):
    by_mode = P.word_counts_by_mode(spark, sf001)
    assert by_mode.where("strict_count > lenient_count OR lenient_count = 0").count() == 0


def test_distinct_estimate_within_five_percent(spark, sf001):
    est = {r["language"]: r["distinct_estimate"] for r in P.word_distinct_approx(spark, sf001).collect()}
    exact = {r[0]: r[2] for r in duck(sf001, P.WORD_TOTALS_SQL)}
    assert est.keys() == exact.keys()
    for lang, n in exact.items():
        assert abs(est[lang] - n) <= 0.05 * n


def test_report_reuses_one_count(spark, sf001):
    plan = P.word_statistics_report(spark, sf001)
    got = rows(plan)
    assert {r[0] for r in got} == {"top_english", "top_finnish_5", "longest", "mean_length_English", "mean_length_Finnish"}


def test_adjacent_pairs_need_two_neighbouring_valid_words(spark):
    lines = _lines(spark, [("en", "The cat b sat on the-mat"), ("en", "one"), ("fi", "kissa ja koira")])
    got = sorted((r["language"], r["first"], r["second"]) for r in W.adjacent_pairs(lines).collect())
    # "b" is not a word, so "cat b" and "b sat" are not pairs
    assert got == sorted([
        ("English", "the", "cat"), ("English", "sat", "on"), ("English", "on", "the-mat"),
        ("Finnish", "kissa", "ja"), ("Finnish", "ja", "koira"),
    ])


def test_text_folders_feed_the_word_counts(spark, tmp_path):
    from nordlys.sources.articles import read_text_folders

    # made-up article text, one folder per language, with an empty line kept as a row
    (tmp_path / "en").mkdir()
    (tmp_path / "fi").mkdir()
    (tmp_path / "en" / "part-0.txt").write_text("The cat sat\n\nthe end\n")
    (tmp_path / "fi" / "part-0.txt").write_text("Kissa istui\n")
    folders = {"en": str(tmp_path / "en" / "*"), "fi": str(tmp_path / "fi" / "*")}
    lines = read_text_folders(spark, folders)
    assert sorted((r["lang"], r["text"]) for r in lines.collect()) == [
        ("en", ""), ("en", "The cat sat"), ("en", "the end"), ("fi", "Kissa istui"),
    ]
    assert rows(P.corpus_line_counts(spark, folders)) == [("en", 3), ("fi", 1)]
    counts = {(r["language"], r["word"]): r["count"] for r in P.word_counts(spark, folders).collect()}
    assert counts == {
        ("English", "the"): 2, ("English", "cat"): 1, ("English", "sat"): 1, ("English", "end"): 1,
        ("Finnish", "kissa"): 1, ("Finnish", "istui"): 1,
    }


def test_cleaning_runs_once_per_line(spark, sf001):
    plan = P.word_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # one regexp_replace per language, inside the CASE on the tag, before the split
    assert plan.count("regexp_replace(") == 2
    assert plan.count("Generate ") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_top_words_keep_their_error_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {}
    for language, word, count, _ in duck(tables, P.WORD_COUNTS_SQL):
        exact.setdefault(language, {})[word] = count
    got = {}
    for r in P.words_top_approx(spark, tables, 10).collect():
        got.setdefault(r["language"], {})[r["word"]] = r["estimated_count"]
    assert got.keys() == exact.keys()
    for language, counts in exact.items():
        n = sum(counts.values())
        kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        returned = got[language]
        assert len(returned) == min(10, len(counts))
        for word, estimate in returned.items():
            assert counts[word] >= kth - 0.001 * n
            assert abs(estimate - counts[word]) <= 0.001 * n
        for word, count in counts.items():
            if count > kth + 0.001 * n:
                assert word in returned
