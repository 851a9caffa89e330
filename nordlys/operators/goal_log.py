"""What the shot log tells between the goals: missing or repeated goals, and leads by minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordlys.sources.shots import AWAY, GAME_KEY, GOAL, HOME

AUDIT_COLUMNS = [*GAME_KEY, "team", "teamCode", "goal_no", "logged", "after_time", "before_time"]
LAST_MINUTE = 60


def _side(side: str, code: str, prior: str) -> Column:
    own_goal = (F.col("event") == GOAL) & (F.col("team") == side)
    return F.struct(
        F.lit(side).alias("side"),
        F.col(code).alias("teamCode"),
        F.col(prior).alias("prior"),
        F.when(own_goal, F.col("shotID")).alias("goal_id"),
    )


def goal_log_audit(shots: DataFrame) -> DataFrame:
    """Goals of a side that the log lacks (``logged`` 0) or holds more than once.

    A side's goals are numbered up to its highest score after any shot. Goal n is logged by
    each GOAL row that has n - 1 goals before it, and it fell between the last row that shows
    fewer than n goals (``after_time``) and the first that shows n or more (``before_time``,
    null when no row does). Rows of one shotID count once.

    Every shot is seen from both sides. Times and goals are first summed up for each score of
    a side, so that a game's rows never meet; a side has only as many scores as goals.
    """
    home, away = _side(HOME, "homeTeamCode", "homeTeamGoals"), _side(AWAY, "awayTeamCode", "awayTeamGoals")
    seen = shots.select(*GAME_KEY, "time", F.inline(F.array(home, away)))
    each_goal = seen.groupBy(*GAME_KEY, "side", "teamCode", "prior", "goal_id").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    by_score = each_goal.groupBy(*GAME_KEY, "side", "teamCode", "prior").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count("goal_id").alias("goals")
    )
    scores = by_score.groupBy(*GAME_KEY, "side", "teamCode").agg(
        F.collect_list(F.struct("prior", "first", "last", "goals")).alias("scores"),
        F.max(F.col("prior") + F.when(F.col("goals") > 0, 1).otherwise(0)).alias("final"),
    )
    numbered = scores.where("final > 0").withColumn("goal_no", F.explode(F.sequence(F.lit(1), F.col("final"))))

    def among(column: str, condition) -> Column:
        return F.transform(F.filter("scores", condition), lambda s: s[column])

    n = F.col("goal_no")
    found = numbered.select(
        *GAME_KEY,
        F.col("side").alias("team"),
        "teamCode",
        n.cast("int").alias("goal_no"),
        F.coalesce(F.get(among("goals", lambda s: s["prior"] == n - 1), F.lit(0)), F.lit(0)).cast("long").alias("logged"),
        F.array_max(among("last", lambda s: s["prior"] < n)).alias("after_time"),
        F.array_min(among("first", lambda s: s["prior"] >= n)).alias("before_time"),
    )
    return found.where("logged != 1").select(*AUDIT_COLUMNS)


def win_chances(shots: DataFrame, last_minute: int = LAST_MINUTE) -> DataFrame:
    """Games and home wins for every minute and goal lead of the home team.

    A minute's score is the highest after any shot up to its end, 0-0 before the first shot.
    Shots are summed up for each game and minute, and a game hands on one row a minute.
    """
    minute = F.greatest(F.lit(1), F.least(F.ceil(F.col("time") / 60), F.lit(last_minute + 1))).cast("int").alias("minute")

    def score(prior: str, side: str) -> Column:
        own_goal = (F.col("event") == GOAL) & (F.col("team") == side)
        return F.max(F.col(prior) + F.when(own_goal, 1).otherwise(0))

    by_minute = shots.groupBy(*GAME_KEY, "homeTeamWon", minute).agg(
        score("homeTeamGoals", HOME).alias("home"), score("awayTeamGoals", AWAY).alias("away")
    )
    games = by_minute.groupBy(*GAME_KEY, "homeTeamWon").agg(F.collect_list(F.struct("minute", "home", "away")).alias("scores"))

    def best(side: str) -> Column:
        until = F.filter("scores", lambda s: s["minute"] <= F.col("minute"))
        return F.coalesce(F.array_max(F.transform(until, lambda s: s[side])), F.lit(0))

    states = games.withColumn("minute", F.explode(F.sequence(F.lit(1), F.lit(last_minute))))
    leads = states.groupBy("minute", (best("home") - best("away")).alias("homeLead")).agg(
        F.count("*").alias("games"), F.count_if(F.col("homeTeamWon") == 1).alias("homeWins")
    )
    return leads.withColumn("homeWinShare", F.col("homeWins") / F.col("games"))
