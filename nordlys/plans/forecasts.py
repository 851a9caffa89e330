"""Jobs that look behind the league tables: damaged logs, chances of shots, games and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.operators import goal_log, ratings
from nordlys.operators import expected_goals as X
from nordlys.operators.games import GAME_COLUMNS, scoreboard
from nordlys.operators.league import match_points, team_games
from nordlys.plans.matches import COUNTING_INPUT, SCOREBOARD_INPUT
from nordlys.sources.schedule import read_starts_from
from nordlys.sources.shots import GAME_KEY, read_shots_from
from nordlys.sources.tables import fresh_dir, job_dir, read_back, write_table


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoreboard(read_shots_from(spark, tables_dir, SCOREBOARD_INPUT)).select(*GAME_COLUMNS)


def goal_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals that the shot log lost or holds more than once, with the time span in which each fell."""
    return goal_log.goal_log_audit(read_shots_from(spark, tables_dir, COUNTING_INPUT))


def win_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the home team went on to win, for every minute and goal lead."""
    columns = [*GAME_KEY, "homeTeamWon", "time", "team", "event", "homeTeamGoals", "awayTeamGoals"]
    return goal_log.win_chances(read_shots_from(spark, tables_dir, columns))


def expected_goals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every shot's chance of becoming a goal; a summary for each season and team is written
    as a table of its own."""
    out = out_dir or job_dir(spark, "expected_goals")
    shots = read_shots_from(spark, tables_dir, X.SHOT_TRAITS).distinct()
    shots = read_back(shots, write_table(shots, f"{out}/distinct_shots"))
    chances = X.expected_goals(shots)
    chances = read_back(chances, write_table(chances, f"{out}/shots"))
    write_table(X.team_summary(chances), f"{out}/teams")
    return chances


def team_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of every season's teams from their results and those of their opponents."""
    return ratings.team_strengths(_games(spark, tables_dir)).select(*ratings.STRENGTH_COLUMNS)


def title_chances(spark: SparkSession, tables_dir: str, day: str = "01-01") -> DataFrame:
    """Each team's chance of the most regular-season points, as it stood on a day (month and
    day, UTC) of the year in which the season ends.

    Games that start on that day or later are open, whatever their result; games without a
    known start count as played.
    """
    games = _games(spark, tables_dir).where("isPlayOffGame = 0").join(read_starts_from(spark, tables_dir), GAME_KEY, "left")
    midnight = F.to_timestamp(F.concat(F.col("season") + 1, F.lit(f"-{day} 00:00:00+00:00")))
    games = games.withColumn("open", F.coalesce(F.col("starts_at") >= midnight, F.lit(False)))
    games = read_back(games, write_table(games, fresh_dir(spark, "title_chances")))
    played, still_open = games.where("NOT open"), games.where("open")
    # Every team of the season has a row, also one that has not played yet.
    teams = team_games(games).select("season", "teamCode", F.lit(0).cast("long").alias("points"))
    earned = match_points(team_games(played)).select("season", "teamCode", F.col("points").cast("long").alias("points"))
    points = teams.unionByName(earned).groupBy("season", "teamCode").agg(F.sum("points").alias("points"))
    return ratings.title_chances(points, still_open, ratings.team_strengths(played)).select(
        "season", "teamCode", "points", "openGames", "titleChance"
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view named ``shots``.

_SIDES_SQL = """
WITH s AS (SELECT DISTINCT shotID, season, game_id, time, team, event, homeTeamCode, awayTeamCode, homeTeamGoals, awayTeamGoals FROM shots),
v AS (
  SELECT season, game_id, 'HOME' AS side, homeTeamCode AS teamCode, homeTeamGoals AS prior, time, event = 'GOAL' AND team = 'HOME' AS goal FROM s
  UNION ALL
  SELECT season, game_id, 'AWAY', awayTeamCode, awayTeamGoals, time, event = 'GOAL' AND team = 'AWAY' FROM s)
"""

GOAL_LOG_AUDIT_SQL = f"""
{_SIDES_SQL},
f AS (SELECT season, game_id, side, teamCode, max(prior + goal::INT) AS final FROM v GROUP BY ALL),
n AS (SELECT *, unnest(range(1, final + 1))::INT AS goal_no FROM f)
SELECT season, game_id, side AS team, teamCode, goal_no, count(*) FILTER (goal AND prior = goal_no - 1) AS logged,
  max(time) FILTER (prior < goal_no) AS after_time, min(time) FILTER (prior >= goal_no) AS before_time
FROM n JOIN v USING (season, game_id, side, teamCode) GROUP BY ALL HAVING logged != 1
"""

WIN_CHANCES_SQL = """
WITH g AS (SELECT DISTINCT season, game_id, homeTeamWon FROM shots),
m AS (SELECT *, unnest(range(1, 61))::INT AS minute FROM g),
l AS (
  SELECT minute, m.season, m.game_id, any_value(m.homeTeamWon) AS won,
    coalesce(max(homeTeamGoals + (event = 'GOAL' AND team = 'HOME')::INT), 0) - coalesce(max(awayTeamGoals + (event = 'GOAL' AND team = 'AWAY')::INT), 0) AS homeLead
  FROM m LEFT JOIN shots s ON s.season = m.season AND s.game_id = m.game_id AND s.time <= 60 * minute GROUP BY ALL)
SELECT minute, homeLead, count(*) AS games, sum(won)::BIGINT AS homeWins, sum(won) / count(*) AS homeWinShare FROM l GROUP BY ALL
"""
