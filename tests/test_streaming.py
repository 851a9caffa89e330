"""Streaming jobs on small hand-made feeds: final results equal the batch operators."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
from conftest import rows

from nordlys.functions.text import LENIENT
from nordlys.operators import games as G
from nordlys.operators import league as L
from nordlys.operators import words as W
from nordlys.sources.articles import ARTICLE_LINES_SCHEMA
from nordlys.sources.shots import SHOTS_SCHEMA
from nordlys.streaming import jobs as S

T0 = dt.datetime(2021, 10, 1, 18, 0, 0)


def _shot(sid, season, game, home, away, playoff, t, team, event, h, a, minutes):
    return (sid, home, away, season, playoff, game, t, 1, team, None, event, h, a, 0, None, T0 + dt.timedelta(minutes=minutes))


# Made-up shot feed: three games, a late re-delivered goal, and a late shot that changes
# a result after its game looked finished.
FEED = [
    [
        _shot(1, 2021, 20001, "AAA", "BBB", 0, 100, "HOME", "GOAL", 0, 0, 0),
        _shot(2, 2021, 20001, "AAA", "BBB", 0, 900, "AWAY", "SHOT", 1, 0, 1),
        _shot(3, 2021, 20002, "CCC", "AAA", 0, 300, "AWAY", "GOAL", 0, 0, 2),
        _shot(3, 2021, 20002, "CCC", "AAA", 0, 300, "AWAY", "GOAL", 0, 0, 2),
    ],
    [
        _shot(4, 2021, 20002, "CCC", "AAA", 0, 3500, "HOME", "GOAL", 0, 1, 10),
        _shot(5, 2021, 30001, "BBB", "CCC", 1, 3700, "HOME", "GOAL", 2, 2, 11),
    ],
    [
        _shot(6, 2021, 20001, "AAA", "BBB", 0, 3650, "AWAY", "GOAL", 1, 0, 600),
        _shot(7, 2021, 20001, "AAA", "BBB", 0, 3700, "AWAY", "GOAL", 1, 1, 601),
        _shot(3, 2021, 20002, "CCC", "AAA", 0, 300, "AWAY", "GOAL", 0, 0, 2),
    ],
]


def _write_feed(spark, batches, schema, root):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{root}/slice={i:04d}")
    return root


def _dirs():
    run = tempfile.mkdtemp(prefix="nordlys-stream-")
    return f"{run}/feed", f"{run}/sink", f"{run}/checkpoint"


def _all_shots(spark):
    return spark.createDataFrame([r for b in FEED for r in b], SHOTS_SCHEMA)


def test_games_stream_equals_batch(spark):
    feed, sink, ckpt = _dirs()
    _write_feed(spark, FEED, SHOTS_SCHEMA, feed)
    got = S.run_games_stream(spark, feed, sink, ckpt, files_per_trigger=1)
    assert rows(got) == rows(G.scoreboard(_all_shots(spark)).select(*G.GAME_COLUMNS))


def test_games_stream_restart_equals_batch(spark):
    feed, sink, ckpt = _dirs()
    _write_feed(spark, FEED, SHOTS_SCHEMA, feed)
    got = S.run_games_stream_with_restart(spark, feed, sink, ckpt, files_per_trigger=1, stop_after_batches=1)
    assert rows(got) == rows(G.scoreboard(_all_shots(spark)).select(*G.GAME_COLUMNS))


def test_standings_stream_moves_points_on_late_shots(spark):
    feed, sink, ckpt = _dirs()
    _write_feed(spark, FEED, SHOTS_SCHEMA, feed)
    got = S.run_standings_stream(spark, feed, sink, ckpt, files_per_trigger=1)
    want = L.standings(L.match_points(L.team_games(G.scoreboard(_all_shots(spark))))).select(*L.STANDING_COLUMNS)
    assert rows(got) == rows(want)


def test_shots_dedup_stream_keeps_one_copy(spark):
    feed, sink, ckpt = _dirs()
    _write_feed(spark, FEED, SHOTS_SCHEMA, feed)
    got = S.run_shots_dedup_stream(spark, feed, sink, ckpt, files_per_trigger=1)
    assert sorted(r["shotID"] for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert rows(got) == rows(_all_shots(spark).dropDuplicates(["shotID"]))


def test_watermarked_stream_emits_each_game_once(spark):
    feed, sink, ckpt = _dirs()
    _write_feed(spark, FEED, SHOTS_SCHEMA, feed)
    got = S.run_watermarked_games_stream(spark, feed, sink, ckpt, files_per_trigger=1, lateness="30 minutes")
    ids = sorted(r["game_id"] for r in got.collect())
    # 20001's last shots are the newest of the feed, so it is still open at the end
    assert ids == [20002, 30001]
    first = {r["game_id"]: r["first_arrival"] for r in got.collect()}
    assert first[20002] == T0 + dt.timedelta(minutes=2)


# Made-up feed where a game's late goal arrives after the game has been closed: the
# third slice moves the watermark past game 20001's lateness limit first.
LATE_FEED = [
    [
        _shot(1, 2021, 20001, "AAA", "BBB", 0, 100, "HOME", "GOAL", 0, 0, 0),
        _shot(2, 2021, 20001, "AAA", "BBB", 0, 900, "AWAY", "SHOT", 1, 0, 1),
    ],
    [_shot(3, 2021, 20002, "CCC", "AAA", 0, 300, "AWAY", "GOAL", 0, 0, 120)],
    [_shot(4, 2021, 20002, "CCC", "AAA", 0, 500, "AWAY", "SHOT", 0, 1, 240)],
    [
        _shot(5, 2021, 20001, "AAA", "BBB", 0, 3650, "AWAY", "GOAL", 1, 0, 245),
        _shot(6, 2021, 20002, "CCC", "AAA", 0, 600, "HOME", "GOAL", 0, 1, 246),
    ],
]


def test_watermarked_stream_drops_shots_of_closed_games(spark):
    feed, sink, ckpt = _dirs()
    _write_feed(spark, LATE_FEED, SHOTS_SCHEMA, feed)
    got = {r["game_id"]: (r["homeGoals"], r["awayGoals"], r["lastGoalTime"])
           for r in S.run_watermarked_games_stream(spark, feed, sink, ckpt, files_per_trigger=1, lateness="30 minutes").collect()}
    assert got[20001] == (1, 0, 100)  # the goal arriving at minute 245 came after closing
    assert 20002 not in got  # its last shot is within the lateness of the newest arrival


def test_closed_game_stays_closed_for_good(spark):
    # Made-up feed: a shot arrives twenty days after its game was closed.
    late = [[_shot(9, 2021, 20001, "AAA", "BBB", 0, 1200, "HOME", "SHOT", 0, 0, 20 * 1440)]]
    later = [[_shot(10, 2021, 20003, "CCC", "AAA", 0, 300, "AWAY", "SHOT", 0, 0, 40 * 1440)]]
    newest = [[_shot(11, 2021, 20003, "CCC", "AAA", 0, 300, "AWAY", "SHOT", 0, 0, 60 * 1440)]]
    feed, sink, ckpt = _dirs()
    _write_feed(spark, LATE_FEED + late + later + newest, SHOTS_SCHEMA, feed)
    got = S.run_watermarked_games_stream(spark, feed, sink, ckpt, files_per_trigger=1, lateness="30 minutes")
    assert [r["homeGoals"] for r in got.where("game_id = 20001").collect()] == [1]


def test_shots_dedup_stream_keeps_late_shots_and_drops_late_copies(spark):
    # Made-up feed: an unseen shot dated days before the rest, and a copy days after the first.
    day = 1440
    shots = [[_shot(i, 2021, 20001, "AAA", "BBB", 0, i, "HOME", "SHOT", 0, 0, at)] for i, at in
             [(1, 10 * day), (2, 11 * day), (3, 12 * day), (4, 2 * day), (1, 20 * day), (5, 21 * day)]]
    feed, sink, ckpt = _dirs()
    _write_feed(spark, shots, SHOTS_SCHEMA, feed)
    got = S.run_shots_dedup_stream(spark, feed, sink, ckpt, files_per_trigger=1)
    assert sorted(r["shotID"] for r in got.collect()) == [1, 2, 3, 4, 5]


def test_word_counts_stream_equals_batch(spark):
    feed, sink, ckpt = _dirs()
    batches = [
        [(1, "en", "en/a.txt", 1, "The cat and the hat"), (2, "fi", "fi/a.txt", 1, "Kissa ja koira")],
        [(3, "en", "en/a.txt", 2, "the end"), (4, "fi", "fi/a.txt", 2, "")],
    ]
    _write_feed(spark, batches, ARTICLE_LINES_SCHEMA, feed)
    got = S.run_word_counts_stream(spark, feed, sink, ckpt, files_per_trigger=1)
    lines = spark.createDataFrame([r for b in batches for r in b], ARTICLE_LINES_SCHEMA)
    assert rows(got) == rows(W.word_counts(lines, LENIENT))


def test_standings_stream_survives_a_restart(spark):
    feed, sink, ckpt = _dirs()
    _write_feed(spark, FEED, SHOTS_SCHEMA, feed)
    S.stop_after(S.start_standings_stream(spark, feed, sink, ckpt, files_per_trigger=1), 1)
    S.run_to_end(S.start_standings_stream(spark, feed, sink, ckpt, files_per_trigger=1))
    got = S.standings_log(sink).current(spark)
    want = L.standings(L.match_points(L.team_games(G.scoreboard(_all_shots(spark))))).select(*L.STANDING_COLUMNS)
    assert rows(got) == rows(want)


def test_neighbouring_games_share_their_state(spark):
    # Made-up feed: 300 games in each of two slices, and a much later game that closes them.
    slices = [[_shot(1000 * s + i, 2021, 20000 + i, "AAA", "BBB", 0, 100 + s, "HOME", "GOAL", s, 0, s) for i in range(300)] for s in (0, 1)]
    slices += [[_shot(5000 + m, 2021, 29000, "CCC", "AAA", 0, 100, "AWAY", "SHOT", 0, 0, m)] for m in (500, 900)]
    feed, sink, ckpt = _dirs()
    _write_feed(spark, slices, SHOTS_SCHEMA, feed)
    for start in (S.start_standings_stream, S.start_watermarked_games_stream):
        query = start(spark, feed, f"{sink}-{start.__name__}", f"{ckpt}-{start.__name__}", files_per_trigger=1)
        S.run_to_end(query)
        assert max(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) < 20
    closed = spark.read.parquet(f"{sink}-start_watermarked_games_stream/closed_games")
    assert rows(closed.select("game_id", "homeGoals", "lastGoalTime")) == [(20000 + i, 2, 101) for i in range(300)]


def test_task_combines_its_shots_by_game(monkeypatch):
    monkeypatch.setattr(S, "_SHOTS_TOGETHER", 100)
    codes, numbers = ("homeTeamCode", "awayTeamCode"), ("home", "away", "goal_time")
    names = ["block", "season", "game_id", *codes, "isPlayOffGame", *numbers]
    schema = pa.schema([pa.field(n, pa.string() if n in codes else pa.int64(), nullable=n not in numbers) for n in names])
    shots = [[0, 2021, 20001 + i % 3, "AAA", "BBB", 0, i % 5, i % 7, i] for i in range(600)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, s)) for s in shots[i : i + 40]], schema) for i in range(0, 600, 40)]
    got = [tuple(r.values()) for b in S._combine_shots(iter(batches)) for r in b.to_pylist()]
    assert sorted(got) == [(0, 2021, 20001 + g, "AAA", "BBB", 0, 4, 6, 597 + g) for g in range(3)]
    assert list(S._combine_shots(iter([]))) == []
