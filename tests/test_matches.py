"""Match jobs against their reference SQL, on the standard and the odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same, rows
from pyspark.sql import functions as F

from nordlys.operators import games as G
from nordlys.operators import league as L
from nordlys.plans import matches as M

CASES = [
    (M.games_scoreboard, M.GAMES_SCOREBOARD_SQL),
    (M.games_goal_count, M.GAMES_GOAL_COUNT_SQL),
    (M.games_scoreless_split, M.GAMES_SCORELESS_SPLIT_SQL),
    (M.games_gap_tolerant, M.GAMES_GAP_TOLERANT_SQL),
    (M.games_method_audit, M.GAMES_METHOD_AUDIT_SQL),
    (M.game_lookup, M.GAME_LOOKUP_SQL),
    (M.team_games, M.TEAM_GAMES_SQL),
    (M.team_games_by_side, M.TEAM_GAMES_BY_SIDE_SQL),
    (M.playoff_records, M.PLAYOFF_RECORDS_SQL),
    (M.playoff_best, M.PLAYOFF_BEST_SQL),
    (M.playoff_best_in_season, M.PLAYOFF_BEST_IN_SEASON_SQL),
    (M.playoff_leaders_report, M.PLAYOFF_LEADERS_REPORT_SQL),
    (M.playoff_drawn_games, M.PLAYOFF_DRAWN_GAMES_SQL),
    (M.match_points, M.MATCH_POINTS_SQL),
    (M.standings, M.STANDINGS_SQL),
    (M.standings_worst, M.STANDINGS_WORST_SQL),
    (M.standings_worst_in_season, M.STANDINGS_WORST_IN_SEASON_SQL),
    (M.regular_season_worst_report, M.REGULAR_SEASON_WORST_REPORT_SQL),
    (M.season_goal_balance, M.SEASON_GOAL_BALANCE_SQL),
    (M.league_row_counts, M.LEAGUE_ROW_COUNTS_SQL),
    (M.shots_load, M.SHOTS_LOAD_SQL),
    (M.games_table_build, M.GAMES_SCOREBOARD_SQL),
    (M.games_upsert, M.GAMES_SCOREBOARD_SQL),
    (M.league_tables_build, M.LEAGUE_TABLES_BUILD_SQL),
    (M.standings_by_side, M.STANDINGS_BY_SIDE_SQL),
    (M.season_outcomes, M.SEASON_OUTCOMES_SQL),
    (M.team_recent_form, M.TEAM_RECENT_FORM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job,sql",
    [CASES[0], CASES[1], CASES[3], CASES[4], CASES[15], CASES[20]],
    ids=["scoreboard", "goal_count", "gap_tolerant", "audit", "worst", "load"],
)
def test_job_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _shots(spark, rows_):
    """Hand-made shot logs: (game, shotID, time, team, event, home_before, away_before)."""
    data = [
        (2020, g, "AAA", "BBB", 0, sid, t, side, ev, h, a)
        for (g, sid, t, side, ev, h, a) in rows_
    ]
    return spark.createDataFrame(
        data,
        "season int, game_id bigint, homeTeamCode string, awayTeamCode string, isPlayOffGame int,"
        " shotID bigint, time int, team string, event string, homeTeamGoals int, awayTeamGoals int",
    )


def _results(df):
    return {r["game_id"]: (r["homeGoals"], r["awayGoals"], r["lastGoalTime"]) for r in df.collect()}


def test_game_methods_on_hand_made_logs(spark):
    logs = [
        # scoreless
        (1, 1, 100, "HOME", "SHOT", 0, 0), (1, 2, 200, "AWAY", "MISS", 0, 0),
        # overtime
        (2, 3, 500, "HOME", "GOAL", 0, 0), (2, 4, 1500, "AWAY", "GOAL", 1, 0), (2, 5, 3700, "AWAY", "GOAL", 1, 1),
        # last second
        (3, 6, 3600, "HOME", "GOAL", 0, 0),
        # last goal missing
        (4, 7, 500, "HOME", "GOAL", 0, 0), (4, 8, 900, "AWAY", "SHOT", 1, 0), (4, 9, 2000, "AWAY", "SHOT", 2, 0),
        # only goal missing
        (5, 10, 100, "HOME", "SHOT", 0, 0), (5, 11, 800, "AWAY", "SHOT", 0, 1),
        # two goals in the same second, plus a re-delivered copy of one of them
        (6, 12, 1000, "HOME", "GOAL", 0, 0), (6, 13, 1000, "HOME", "GOAL", 0, 0), (6, 13, 1000, "HOME", "GOAL", 0, 0),
    ]
    shots = _shots(spark, logs)
    assert _results(G.scoreboard(shots)) == {
        1: (0, 0, 0), 2: (1, 2, 3700), 3: (1, 0, 3600), 4: (2, 0, 500), 5: (0, 1, 0), 6: (1, 0, 1000),
    }
    assert _results(G.goal_count(shots)) == {
        1: (0, 0, 0), 2: (1, 2, 3700), 3: (1, 0, 3600), 4: (1, 0, 500), 5: (0, 0, 0), 6: (2, 0, 1000),
    }
    assert _results(G.gap_tolerant(shots)) == {
        1: (0, 0, 0), 2: (1, 2, 3700), 3: (1, 0, 3600), 4: (2, 0, 900), 5: (0, 1, 100), 6: (2, 0, 1000),
    }
    audit = {r["game_id"] for r in G.method_audit(shots).collect()}
    assert audit == {4, 5, 6}
    split = {r["game_id"]: r["part"] for r in G.scoreless_split(shots).collect()}
    assert split[1] == "scoreless" and split[5] == "scoreless" and split[2] == "scoring"


def test_points_scheme(spark):
    games = spark.createDataFrame(
        [
            (2020, 1, "A", "B", 0, 1, 1, 3000),  # draw: 1 point each, both losses
            (2020, 2, "A", "B", 0, 1, 2, 3700),  # overtime: 1 and 2
            (2020, 3, "A", "B", 0, 1, 0, 3600),  # exactly 3600 s is regulation: 3 and 0
        ],
        "season int, game_id bigint, homeTeamCode string, awayTeamCode string, isPlayOffGame int,"
        " homeGoals int, awayGoals int, lastGoalTime int",
    )
    points = L.match_points(L.team_games(games)).collect()
    pts = {(r["game_id"], r["teamCode"]): (r["points"], r["win"], r["loss"]) for r in points}
    assert pts == {
        (1, "A"): (1, 0, 1), (1, "B"): (1, 0, 1),
        (2, "A"): (1, 0, 1), (2, "B"): (2, 1, 0),
        (3, "A"): (3, 1, 0), (3, "B"): (0, 0, 1),
    }
    table = {r["teamCode"]: r for r in L.standings(L.match_points(L.team_games(games))).collect()}
    assert table["A"]["games"] == table["A"]["wins"] + table["A"]["losses"] == 3


def test_laws(spark, sf001):
    tg = M.team_games(spark, sf001)
    games = M.games_scoreboard(spark, sf001)
    assert tg.count() == 2 * games.count()
    assert all(r["balanced"] for r in M.season_goal_balance(spark, sf001).collect())
    both = rows(M.team_games_by_side(spark, sf001, "both").drop("side"))
    assert both == rows(tg)
    home = M.team_games_by_side(spark, sf001, "home").count()
    away = M.team_games_by_side(spark, sf001, "away").count()
    assert home + away == 2 * games.count()
    split = M.games_scoreless_split(spark, sf001)
    assert rows(split.drop("part")) == rows(M.games_goal_count(spark, sf001))
    assert split.where(F.col("part") == "scoreless").where("homeGoals + awayGoals + lastGoalTime > 0").count() == 0


def test_upsert_keeps_untouched_games(spark, sf001):
    from nordlys.sources.shots import read_shots_from

    shots = read_shots_from(spark, sf001, [*M.SCOREBOARD_INPUT, "ingested_at"])
    cutoff = M.median_ingestion_time(shots)
    result = M.games_upsert(spark, sf001, cutoff=cutoff)
    early = G.scoreboard(shots.where(F.col("ingested_at") < F.lit(cutoff)))
    late_keys = shots.where(F.col("ingested_at") >= F.lit(cutoff)).select("season", "game_id").distinct()
    untouched = early.join(late_keys, ["season", "game_id"], "left_anti").select(*G.GAME_COLUMNS)
    assert rows(result.join(untouched.select("season", "game_id"), ["season", "game_id"], "left_semi")) == rows(untouched)


def test_plan_reads_only_needed_columns_and_one_exchange(spark, sf001):
    plan = M.games_scoreboard(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" not in plan and "shotType" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [M.games_method_audit, M.games_gap_tolerant, M.games_goal_count])
def test_counting_methods_scan_once_with_hash_aggregation(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_lookup_with_a_long_key_list_uses_a_join(spark, sf001):
    games = M.games_scoreboard(spark, sf001)
    keys = [(r["season"], r["game_id"]) for r in games.select("season", "game_id").limit(80).collect()]
    keys = keys + keys[:5] + [(1900, 1)]
    got = M.game_lookup(spark, sf001, keys)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan
    wanted = spark.createDataFrame(list(set(keys)), "season int, game_id bigint")
    assert rows(got) == rows(games.join(wanted, ["season", "game_id"], "left_semi"))


def test_invalid_shots_are_quarantined_with_reasons(spark):
    from nordlys.sources.shots import LEAGUE_COLUMNS, split_valid_shots

    # made up for this test: one valid shot and one row breaking each rule
    rows_ = [
        (1, 2020, 1, "AAA", "BBB", 0, 10, "HOME", "SHOT", 0, 0),
        (2, None, 1, "AAA", "BBB", 0, 10, "HOME", "SHOT", 0, 0),
        (3, 2020, 1, "AAA", "BBB", 2, 10, "HOME", "SHOT", 0, 0),
        (4, 2020, 1, "AAA", "BBB", 0, -5, "HOME", "SHOT", 0, 0),
        (5, 2020, 1, "AAA", "BBB", 0, 10, "HOME", "SHOT", -1, 0),
        (6, 2020, 1, "AAA", "BBB", 0, 10, "home", "SHOT", 0, 0),
        (7, 2020, 1, "AAA", "BBB", 0, 10, "HOME", "Goal", 0, 0),
        (8, 2020, 1, "AAA", "BBB", 0, 10, "HOME ", "SHOT", 0, 0),
    ]
    df = spark.createDataFrame(
        rows_,
        "shotID bigint, season int, game_id bigint, homeTeamCode string, awayTeamCode string,"
        " isPlayOffGame int, time int, team string, event string, homeTeamGoals int, awayTeamGoals int",
    ).select(*LEAGUE_COLUMNS)
    valid, quarantine = split_valid_shots(df)
    assert [r["shotID"] for r in valid.collect()] == [1]
    reasons = {r["shotID"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {
        2: "null season",
        3: "isPlayOffGame not 0 or 1",
        4: "negative time",
        5: "negative score",
        6: "unknown team side",
        7: "unknown event",
        8: "unknown team side",
    }


def test_league_tables_by_method_agree_with_the_scoreboard_tables(spark, sf001):
    table = M.league_tables_by_method(spark, sf001, method="scoreboard")
    regular = table.where("isPlayOffGame = 0").select(*L.STANDING_COLUMNS)
    playoffs = table.where("isPlayOffGame = 1").select(*L.RECORD_COLUMNS)
    assert rows(regular) == rows(M.standings(spark, sf001))
    assert rows(playoffs) == rows(M.playoff_records(spark, sf001))


def test_league_tables_depend_on_the_method_where_the_log_is_damaged(spark, sf001):
    found = {m: M.league_tables_by_method(spark, sf001, method=m) for m in M.GAME_METHODS}
    assert len({tuple(map(str, rows(t))) for t in found.values()}) > 1
    games = {tuple(map(str, rows(t.select("season", "teamCode", "isPlayOffGame", "games")))) for t in found.values()}
    assert len(games) == 1
