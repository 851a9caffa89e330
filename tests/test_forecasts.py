"""Goal log audit, win chances, expected goals, team strengths and title chances."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import assert_same, duck

from nordlys.operators import goal_log, ratings
from nordlys.operators.league import season_records, team_games
from nordlys.plans import forecasts, matches

SHOT = "shotID long, season int, game_id long, homeTeamCode string, awayTeamCode string, isPlayOffGame int, time int, team string, event string, homeTeamGoals int, awayTeamGoals int"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_and_win_chances_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(forecasts.goal_log_audit(spark, tables), tables, forecasts.GOAL_LOG_AUDIT_SQL)
    assert_same(forecasts.win_chances(spark, tables), tables, forecasts.WIN_CHANCES_SQL)


def test_audit_explains_the_difference_between_methods(spark, sf001):
    off = Counter()
    for r in forecasts.goal_log_audit(spark, sf001).collect():
        off[r.season, r.game_id, r.team] += r.logged - 1
    counted = {(r.season, r.game_id): (r.homeGoals, r.awayGoals) for r in matches.games_goal_count(spark, sf001).collect()}
    for g in matches.games_scoreboard(spark, sf001).collect():
        key = (g.season, g.game_id)
        assert counted[key] == (g.homeGoals + off[*key, "HOME"], g.awayGoals + off[*key, "AWAY"])


def test_audit_of_a_lost_goal(spark):
    # Made-up log: the away side's first goal was never recorded.
    shots = spark.createDataFrame([(1, 2020, 1, "AAA", "BBB", 0, 100, "HOME", "SHOT", 0, 0), (2, 2020, 1, "AAA", "BBB", 0, 800, "AWAY", "SHOT", 0, 1)], SHOT)
    assert list(map(tuple, goal_log.goal_log_audit(shots).collect())) == [(2020, 1, "AWAY", "BBB", 1, 0, 100, 800)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_chances_are_calibrated(spark, request, which):
    tables = request.getfixturevalue(which)
    got = forecasts.expected_goals(spark, tables).collect()
    shots = {r[0]: r[1:] for r in duck(tables, "SELECT DISTINCT shotID, shotType, period > 3, location, team, period, isPlayOffGame, homeTeamGoals, awayTeamGoals, event = 'GOAL' FROM shots")}
    assert sorted(r.shotID for r in got) == sorted(shots)
    sums, alike = defaultdict(lambda: [0.0, 0]), defaultdict(set)
    for r in got:
        shot_type, overtime, *traits, goal = shots[r.shotID]
        assert 0 <= r.chance <= 1 and r.goal == goal
        for group in ("all", ("type", shot_type), ("overtime", overtime)):
            sums[group][0] += r.chance
            sums[group][1] += r.goal
        alike[shot_type, *traits].add(r.chance)
    assert all(abs(chance - goals) <= max(2, 0.05 * goals) for chance, goals in sums.values())
    assert all(max(c) - min(c) < 1e-9 for c in alike.values())


GAME = "season int, game_id long, homeTeamCode string, awayTeamCode string, isPlayOffGame int, homeGoals int, awayGoals int, lastGoalTime int"


def test_strengths_of_one_game(spark):
    games = spark.createDataFrame([(2020, 1, "A", "B", 0, 3, 1, 50), (2021, 1, "A", "B", 0, 1, 1, 50)], GAME)
    got = {(r.season, r.teamCode): (r.games, r.wins, round(r.strength, 4)) for r in ratings.team_strengths(games).collect()}
    assert got == {(2020, "A"): (1, 1, 1.6956), (2020, "B"): (1, 0, 0.5898), (2021, "A"): (1, 0.5, 1), (2021, "B"): (1, 0.5, 1)}


def test_expected_wins_equal_wins(spark, sf001):
    rated = {(r.season, r.teamCode): r for r in forecasts.team_strengths(spark, sf001).collect()}
    expected, mean = Counter(), defaultdict(list)
    for g in matches.games_scoreboard(spark, sf001).collect():
        home, away = (g.season, g.homeTeamCode), (g.season, g.awayTeamCode)
        s, t = rated[home].strength, rated[away].strength
        expected[home] += s / (s + t)
        expected[away] += t / (s + t)
    for key, r in rated.items():
        mean[key[0]].append(r.strength / (r.strength + 1))
        assert math.isclose(expected[key] + 2 * mean[key[0]][-1], r.wins + 1, rel_tol=1e-7)
    assert all(math.isclose(np.mean(m), 0.5, rel_tol=1e-7) for m in mean.values())


def test_title_chances_of_two_open_games(spark):
    points = spark.createDataFrame([(2020, "A", 3), (2020, "B", 0), (2020, "C", 0), (2021, "A", 5), (2021, "B", 5)], "season int, teamCode string, points long")
    still_open = spark.createDataFrame([(2020, "B", "A"), (2020, "C", "B")], "season int, homeTeamCode string, awayTeamCode string")
    strengths = spark.createDataFrame([(2020, "A", 3.0)], "season int, teamCode string, strength double")
    got = {(r.season, r.teamCode): (r.openGames, r.titleChance) for r in ratings.title_chances(points, still_open, strengths).collect()}
    # A wins the first game in 3 of 4 seasons; else B has 3 points too, and 6 after a win over C.
    want = {"A": 0.75 + 0.25 * 0.5 / 3, "B": 0.25 * (0.5 + 0.5 / 3), "C": 0.25 * 0.5 / 3}
    assert all(abs(got[2020, t][1] - w) < 0.01 for t, w in want.items())
    assert got[2021, "A"] == got[2021, "B"] == (0, 0.5) and got[2020, "B"][0] == 2


def test_title_chances_add_up(spark, sf001):
    total = Counter()
    for r in forecasts.title_chances(spark, sf001).collect():
        total[r.season] += r.titleChance
    assert total and all(math.isclose(t, 1) for t in total.values())


def test_a_drawn_playoff_game_is_neither_won_nor_lost(spark):
    games = spark.createDataFrame([(2020, 30001, "A", "B", 1, 2, 2, 50), (2020, 1, "A", "B", 0, 2, 2, 50)], GAME)
    got = {(r.teamCode, r.isPlayOffGame): (r.games, r.wins, r.losses, r.points) for r in season_records(team_games(games)).collect()}
    assert got == {(t, 1): (1, 0, 0, None) for t in "AB"} | {(t, 0): (1, 0, 1, 1) for t in "AB"}
