"""Team strengths from results, and what they say about the rest of a season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRENGTH_COLUMNS = ["season", "teamCode", "games", "wins", "strength"]
# Simulated seasons, in batches: the chance's standard error stays below 0.003.
BATCHES, BATCH_SEASONS = 16, 2_500


def _solve(wins: np.ndarray, games: np.ndarray) -> np.ndarray:
    """Strengths for which wins equal expected wins. ``games[i, j]`` counts the games of i
    and j; a won and a lost game against an opponent of strength 1 are added here."""
    s = np.ones(len(wins))
    while True:
        new = (wins + 1) / ((games / (s[:, None] + s)).sum(1) + 2 / (s + 1))
        if np.abs(new / s - 1).max(initial=0) < 1e-10:
            return new
        s = new


def team_strengths(games: DataFrame) -> DataFrame:
    """Games, wins and strength of every season's teams.

    A level game is half a win for both. With strengths s and t a team is expected to win
    s / (s + t) of its games against the other; the strengths are those for which every
    team's expected wins equal its wins. Each team also wins one and loses one made-up game
    against an opponent of strength 1, which keeps unbeaten teams finite; these count in
    neither ``games`` nor ``wins``.

    Games are summed up for each pair of teams before a season is solved, so a task holds at
    most the square of a league's teams.
    """
    won = F.when(F.col("homeGoals") > F.col("awayGoals"), 1.0).when(F.col("homeGoals") == F.col("awayGoals"), 0.5).otherwise(0.0)
    sides = F.array(
        F.struct(F.col("homeTeamCode").alias("team"), F.col("awayTeamCode").alias("other"), won.alias("won")),
        F.struct(F.col("awayTeamCode").alias("team"), F.col("homeTeamCode").alias("other"), (1 - won).alias("won")),
    )
    pairs = games.select("season", F.inline(sides)).groupBy("season", "team", "other").agg(F.count("*").alias("n"), F.sum("won").alias("won"))

    def solve(season: pd.DataFrame) -> pd.DataFrame:
        met = season.pivot(index="team", columns="other", values="n").fillna(0)
        met = met.reindex(columns=met.index, fill_value=0)
        wins = season.groupby("team")["won"].sum().reindex(met.index)
        strengths = _solve(wins.to_numpy(), met.to_numpy(float))
        return pd.DataFrame(
            {"season": season["season"].iloc[0], "teamCode": met.index, "games": met.sum(axis=1).astype(int).to_numpy(), "wins": wins.to_numpy(), "strength": strengths}
        )

    return pairs.groupBy("season").applyInPandas(solve, "season int, teamCode string, games long, wins double, strength double")


def title_chances(points: DataFrame, open_games: DataFrame, strengths: DataFrame) -> DataFrame:
    """Each team's chance of ending its season with the most points.

    ``points`` has season, teamCode and points of every team so far, ``open_games`` season,
    homeTeamCode and awayTeamCode of the games to come, ``strengths`` the teams' strengths (1
    if missing). An open game gives 3 points to one side, the home team with chance
    s / (s + t). Teams level at the top share the title. The seasons are played many times
    over with fixed random seeds, in batches that run in parallel.
    """
    rated = points.join(strengths.select("season", "teamCode", "strength"), ["season", "teamCode"], "left").fillna(1.0, ["strength"])
    teams = rated.groupBy("season").agg(F.sort_array(F.collect_list(F.struct("teamCode", "points", "strength"))).alias("teams"))
    # Games between the same two teams differ in nothing, so their number is enough.
    fixtures = open_games.groupBy("season", "homeTeamCode", "awayTeamCode").agg(F.count("*").alias("n"))
    fixtures = fixtures.groupBy("season").agg(F.sort_array(F.collect_list(F.struct("homeTeamCode", "awayTeamCode", "n"))).alias("fixtures"))
    batches = teams.join(fixtures, "season", "left").withColumn("batch", F.explode(F.sequence(F.lit(1), F.lit(BATCHES))))

    def play(frames):
        for frame in frames:
            for row in frame.itertuples():
                code = {t["teamCode"]: i for i, t in enumerate(row.teams)}
                strength = np.array([t["strength"] for t in row.teams])
                totals = np.tile(np.array([t["points"] for t in row.teams], np.int64), (BATCH_SEASONS, 1))
                games, draw = np.zeros(len(code), np.int64), np.random.default_rng([int(row.season), int(row.batch)])
                for f in [] if row.fixtures is None else row.fixtures:
                    home, away, n = code[f["homeTeamCode"]], code[f["awayTeamCode"]], int(f["n"])
                    won = draw.binomial(n, strength[home] / (strength[home] + strength[away]), BATCH_SEASONS)
                    totals[:, home] += 3 * won
                    totals[:, away] += 3 * (n - won)
                    games[[home, away]] += n
                first = totals == totals.max(axis=1, keepdims=True)
                share = (first / first.sum(axis=1, keepdims=True)).mean(axis=0)
                now = [t["points"] for t in row.teams]
                yield pd.DataFrame({"season": row.season, "teamCode": list(code), "points": now, "openGames": games, "share": share})

    played = batches.repartition("season", "batch").mapInPandas(play, "season int, teamCode string, points long, openGames long, share double")
    return played.groupBy("season", "teamCode", "points", "openGames").agg(F.avg("share").alias("titleChance"))
