"""Randomised checks against plain-Python versions of the definitions.

The inputs are generated for the test (made-up text and shot logs), with a fixed seed.
"""

from __future__ import annotations

import random
from collections import Counter

from nordlys.functions.text import ENGLISH, FINNISH
from nordlys.operators import games as G
from nordlys.operators import words as W

ALPHABET = "abcxyzABCXYZåäöÅÄÖéüß-' \t\r1.😀wiki"


def _py_words(text: str, rules, strict: bool) -> list[str]:
    allowed = set(rules.letters + rules.letters.upper() + "-")
    out = []
    for token in text.split(" "):
        if strict:
            word = token if all(c in allowed for c in token) else ""
        else:
            word = "".join(c for c in token if c in allowed)
        word = word.lower()
        ok = (
            len(word) > 0
            and not word.startswith("-")
            and not word.endswith("-")
            and "--" not in word
            and (rules.banned is None or rules.banned not in word)
            and (len(word) > 1 or word in rules.one_letter_words)
        )
        if ok:
            out.append(word)
    return out


def test_tokenizer_matches_plain_python(spark):
    rng = random.Random(7)
    lines = []
    for _ in range(400):
        lang = rng.choice(["en", "fi"])
        text = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40)))
        lines.append((lang, text))
    df = spark.createDataFrame(lines, "lang string, text string")
    rules = {"en": ENGLISH, "fi": FINNISH}
    for mode, strict in (("lenient", False), ("strict", True)):
        want = Counter(
            (rules[lang].language, w) for lang, text in lines for w in _py_words(text, rules[lang], strict)
        )
        got = Counter((r["language"], r["word"]) for r in W.words(df, mode).collect())
        assert got == want, mode


def _py_games(shots):
    """The three result methods, written directly from their definitions."""
    by_game = {}
    for s in shots:
        by_game.setdefault(s[1], []).append(s)
    board, count, gap = {}, {}, {}
    for g, rows in by_game.items():
        uniq = {r[2]: r for r in rows}.values()  # one row per shotID
        goal = lambda r: r[5] == "GOAL"
        board[g] = (
            max(r[6] + (goal(r) and r[4] == "HOME") for r in uniq),
            max(r[7] + (goal(r) and r[4] == "AWAY") for r in uniq),
            max([r[3] for r in uniq if goal(r)], default=0),
        )
        count[g] = (
            sum(goal(r) and r[4] == "HOME" for r in uniq),
            sum(goal(r) and r[4] == "AWAY" for r in uniq),
            max([r[3] for r in uniq if goal(r)], default=0),
        )
        top = max(r[6] + r[7] for r in uniq)
        p = [r for r in uniq if r[6] + r[7] == top]
        lower = [r[3] for r in uniq if r[6] + r[7] < top]
        lower_time = max(lower) if lower else None
        prior = min((r[6], r[7]) for r in p)
        times = [r[3] if goal(r) else lower_time for r in p]
        times = [t for t in times if t is not None]
        gap[g] = (
            prior[0] + sum(goal(r) and r[4] == "HOME" for r in p),
            prior[1] + sum(goal(r) and r[4] == "AWAY" for r in p),
            max(times, default=0),
        )
    return board, count, gap


def test_game_methods_match_plain_python(spark):
    rng = random.Random(11)
    shots, sid = [], 0
    for g in range(150):
        home = away = 0
        t = 0
        for _ in range(rng.randint(1, 25)):
            t += rng.randint(0, 400)
            team = rng.choice(["HOME", "AWAY"])
            event = rng.choices(["SHOT", "GOAL", "MISS"], [6, 2, 3])[0]
            sid += 1
            row = (2020, g, sid, t, team, event, home, away)
            if rng.random() > 0.15:  # some rows are missing from the log
                shots.append(row)
                if rng.random() < 0.1:  # and some are delivered twice
                    shots.append(row)
            if event == "GOAL":
                home, away = (home + 1, away) if team == "HOME" else (home, away + 1)
    df = spark.createDataFrame(
        [(s, g, "AAA", "BBB", 0, i, t, team, ev, h, a) for (s, g, i, t, team, ev, h, a) in shots],
        "season int, game_id bigint, homeTeamCode string, awayTeamCode string, isPlayOffGame int,"
        " shotID bigint, time int, team string, event string, homeTeamGoals int, awayTeamGoals int",
    )
    board, count, gap = _py_games(shots)

    def results(frame):
        return {r["game_id"]: (r["homeGoals"], r["awayGoals"], r["lastGoalTime"]) for r in frame.collect()}

    assert results(G.scoreboard(df)) == board
    assert results(G.goal_count(df)) == count
    assert results(G.gap_tolerant(df)) == gap


def _py_year(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t and all(c in "0123456789" for c in t):
        v = int(t)
        return v if v <= 2**31 - 1 else None
    return None


def test_year_parsing_matches_plain_python(spark):
    from pyspark.sql import functions as F

    from nordlys.sources.sales import parse_year

    rng = random.Random(3)
    pieces = ["2004", " ", "0", "9", ".0", "N/A", "x", "\\t", "\\n", "٢٠٠٤", "99999999999", "-1", "+5"]
    texts = [None, ""] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts = [t.replace("\\t", "\t").replace("\\n", "\n") if t else t for t in texts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, y string")
    got = {r["i"]: r["year"] for r in df.select("i", parse_year(F.col("y")).alias("year")).collect()}
    assert got == {i: _py_year(t) for i, t in enumerate(texts)}


def test_exact_cents_match_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from nordlys.functions.numeric import exact_sum

    rng = random.Random(5)
    rows_ = [(rng.randint(0, 20), rng.choice([None, round(rng.uniform(0, 50), 2), round(rng.uniform(0, 1), 3)]))
             for _ in range(2000)]
    df = spark.createDataFrame(rows_, "g int, v double")
    got = {r["g"]: r["t"] for r in df.groupBy("g").agg(exact_sum("v").alias("t")).collect()}
    want = {}
    for g, v in rows_:
        want.setdefault(g, [])
        if v is not None:
            want[g].append(Decimal(repr(v)))
    want = {
        g: (float(sum(vs).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if vs else None)
        for g, vs in want.items()
    }
    assert got == want
