"""Match jobs: shot feed -> games -> team-games -> playoff records and standings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.operators import games as G
from nordlys.operators import league as L
from nordlys.operators.relational import lookup_keys, union_all
from nordlys.sources.shots import (
    GAME_ATTRS,
    GAME_KEY,
    LEAGUE_COLUMNS,
    drop_redelivered,
    read_shots_from,
    split_valid_shots,
)
from nordlys.sources.tables import (
    begin_table_set,
    commit_table_set,
    job_dir,
    read_back,
    read_latest_partitions,
    write_into_set,
    write_table,
)

# Shot columns a scoreboard needs (no shotID: maxima are immune to re-deliveries).
SCOREBOARD_INPUT = [*GAME_KEY, *GAME_ATTRS, "time", "team", "event", "homeTeamGoals", "awayTeamGoals"]
# Shot columns the counting methods need.
COUNTING_INPUT = ["shotID", *SCOREBOARD_INPUT]

DEFAULT_SEASON = 2022


def _scoreboard_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.scoreboard(read_shots_from(spark, tables_dir, SCOREBOARD_INPUT)).select(*G.GAME_COLUMNS)


GAME_METHODS = {
    "scoreboard": (G.scoreboard, SCOREBOARD_INPUT),
    "goal_count": (G.goal_count, COUNTING_INPUT),
    "gap_tolerant": (G.gap_tolerant, COUNTING_INPUT),
}


def _team_games(spark: SparkSession, tables_dir: str, method: str = "scoreboard") -> DataFrame:
    """Team-games from the game results of the given method (a key of GAME_METHODS)."""
    results, columns = GAME_METHODS[method]
    return L.team_games(results(read_shots_from(spark, tables_dir, columns)).select(*G.GAME_COLUMNS))


def shots_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the shot feed, quarantine bad rows with a reason, drop re-deliveries and
    write the clean shots table (by season) and the quarantine; return the clean table."""
    out = out_dir or job_dir(spark, "shots_clean")
    shots = read_shots_from(spark, tables_dir, LEAGUE_COLUMNS)
    valid, quarantine = split_valid_shots(shots)
    write_table(quarantine, f"{out}/quarantine")
    clean = drop_redelivered(valid).select(*LEAGUE_COLUMNS)
    return read_back(clean, write_table(clean, f"{out}/shots", ["season"]))


def games_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per game: highest score after any shot, last GOAL time."""
    return _scoreboard_games(spark, tables_dir)


def games_goal_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per game from the number of distinct GOAL rows per side."""
    return G.goal_count(read_shots_from(spark, tables_dir, COUNTING_INPUT)).select(*G.GAME_COLUMNS)


def games_scoreless_split(spark: SparkSession, tables_dir: str, part: str = "all") -> DataFrame:
    """Goal-count results labelled scoreless or scoring."""
    shots = read_shots_from(spark, tables_dir, COUNTING_INPUT)
    return G.scoreless_split(shots, part).select(*G.GAME_COLUMNS, "part")


def games_gap_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that tolerate missing GOAL rows."""
    return G.gap_tolerant(read_shots_from(spark, tables_dir, COUNTING_INPUT)).select(*G.GAME_COLUMNS)


def games_method_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games where the three result methods disagree, side by side."""
    return G.method_audit(read_shots_from(spark, tables_dir, COUNTING_INPUT))


DEFAULT_LOOKUP_KEYS = [(2022, 20001), (2022, 20001), (2011, 30001), (2016, 20010), (1990, 1)]


def game_lookup(
    spark: SparkSession, tables_dir: str, keys: Sequence[tuple[int, int]] = DEFAULT_LOOKUP_KEYS
) -> DataFrame:
    """Scoreboard results of the listed games; the key filter reaches the Parquet scan."""
    shots = read_shots_from(spark, tables_dir, SCOREBOARD_INPUT)
    wanted = lookup_keys(shots, GAME_KEY, keys, "season int, game_id bigint")
    return G.scoreboard(wanted).select(*G.GAME_COLUMNS)


def team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per game, one from each team's side, with goals scored and conceded."""
    return _team_games(spark, tables_dir)


def team_games_by_side(spark: SparkSession, tables_dir: str, side: str = "both") -> DataFrame:
    """The home-side, away-side or both views of every game, labelled by side."""
    return L.team_games_by_side(_scoreboard_games(spark, tables_dir), side)


def games_table_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the games table by season as a new atomic version and return it."""
    out = out_dir or job_dir(spark, "games")
    games = _scoreboard_games(spark, tables_dir).select(*G.GAME_COLUMNS)
    return read_back(games, write_table(games, out, ["season"]))


def median_ingestion_time(shots: DataFrame):
    """The approximate median ``ingested_at`` (one scalar)."""
    return shots.agg(F.percentile_approx("ingested_at", 0.5, 10000).alias("t")).first()["t"]


def games_upsert(
    spark: SparkSession, tables_dir: str, cutoff=None, out_dir: str | None = None
) -> DataFrame:
    """Build the games table (by season) from shots that arrived before ``cutoff``, then
    merge the later shots in.

    The later shots are reduced to their own scoreboard and folded into the stored rows of
    the seasons they touch (a per-game maximum, so earlier shots are never read again).
    Only those seasons are rewritten, as a new committed version; games of other seasons
    keep their files, and readers take each season from its newest version.
    """
    out = out_dir or job_dir(spark, "games_upsert")
    shots = read_shots_from(spark, tables_dir, [*SCOREBOARD_INPUT, "ingested_at"])
    t = cutoff if cutoff is not None else median_ingestion_time(shots)
    early = shots.where(F.col("ingested_at") < F.lit(t))
    late = shots.where(F.col("ingested_at") >= F.lit(t))
    base = write_table(G.scoreboard(early).select(*G.GAME_COLUMNS), out, ["season"])
    delta = G.scoreboard(late).select(*G.GAME_COLUMNS)
    delta = read_back(delta, write_table(delta, f"{out}/late"))
    seasons = [r["season"] for r in delta.select("season").distinct().collect()]
    if seasons:
        stored = read_latest_partitions(spark, out, "season", since=base, schema=delta.schema)
        touched = stored.where(F.col("season").isin(seasons)).select(*G.GAME_COLUMNS)
        write_table(G.merge_scoreboards(touched, delta).select(*G.GAME_COLUMNS), out, ["season"])
    return read_latest_partitions(spark, out, "season", since=base, schema=delta.schema).select(*G.GAME_COLUMNS)


def playoff_records(spark: SparkSession, tables_dir: str, method: str = "scoreboard") -> DataFrame:
    """Playoff games, wins and losses per season and team."""
    return L.playoff_records(_team_games(spark, tables_dir, method)).select(*L.RECORD_COLUMNS)


def playoff_best(spark: SparkSession, tables_dir: str, method: str = "scoreboard") -> DataFrame:
    """Per season, every team with the most playoff wins (ties kept)."""
    return L.playoff_best(L.playoff_records(_team_games(spark, tables_dir, method)))


def playoff_best_in_season(
    spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON, method: str = "scoreboard"
) -> DataFrame:
    """The best playoff team of one season; ties go to the smallest team code."""
    return L.playoff_best_in_season(L.playoff_records(_team_games(spark, tables_dir, method)), season)


def playoff_leaders_report(
    spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON, method: str = "scoreboard"
) -> DataFrame:
    """Best playoff teams of every season, with the one pick of ``season`` marked."""
    best = L.playoff_best(L.playoff_records(_team_games(spark, tables_dir, method)))
    return L.mark_chosen(best, season, "wins", largest=True).select(*L.RECORD_COLUMNS, "chosen")


def playoff_drawn_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playoff games recorded as a draw, a sign of missing shots."""
    return G.drawn_playoff_games(_scoreboard_games(spark, tables_dir))


def match_points(spark: SparkSession, tables_dir: str, regulation: int = L.REGULATION_SECONDS) -> DataFrame:
    """Points (3/2/1/0) and win or loss of every regular-season team-game."""
    return L.match_points(_team_games(spark, tables_dir), regulation)


def standings(spark: SparkSession, tables_dir: str, method: str = "scoreboard") -> DataFrame:
    """Regular-season league table: games, wins, losses, goals and points per season and team."""
    return L.standings(L.match_points(_team_games(spark, tables_dir, method))).select(*L.STANDING_COLUMNS)


def standings_worst(spark: SparkSession, tables_dir: str, method: str = "scoreboard") -> DataFrame:
    """Per season, every team with the fewest regular-season points (ties kept)."""
    return L.standings_worst(L.standings(L.match_points(_team_games(spark, tables_dir, method))))


def standings_worst_in_season(
    spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON, method: str = "scoreboard"
) -> DataFrame:
    """The worst regular-season team of one season; ties go to the smallest team code."""
    table = L.standings(L.match_points(_team_games(spark, tables_dir, method)))
    return L.standings_worst_in_season(table, season)


def regular_season_worst_report(
    spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON, method: str = "scoreboard"
) -> DataFrame:
    """Worst regular-season teams of every season, with the one pick of ``season`` marked."""
    worst = L.standings_worst(L.standings(L.match_points(_team_games(spark, tables_dir, method))))
    return L.mark_chosen(worst, season, "points", largest=False).select(*L.STANDING_COLUMNS, "chosen")


def league_tables_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate the feed, then write the games, playoff records and
    standings tables as one committed set (readers switch to all three at once).

    The games table is written first and the other two are derived from the written
    copy, so the shot reduction runs once and a lost executor never recomputes it.
    Returns each table's row count.
    """
    out = out_dir or job_dir(spark, "league")
    shots = read_shots_from(spark, tables_dir, LEAGUE_COLUMNS)
    valid, quarantine = split_valid_shots(shots)
    write_table(quarantine, f"{out}/quarantine")
    version = begin_table_set(f"{out}/tables")
    games = G.scoreboard(drop_redelivered(valid)).select(*G.GAME_COLUMNS)
    stored = read_back(games, write_into_set(games, version, "games", ["season"]))
    tg = L.team_games(stored)
    records = L.playoff_records(tg).select(*L.RECORD_COLUMNS)
    table = L.standings(L.match_points(tg)).select(*L.STANDING_COLUMNS)
    written = {
        "games": stored,
        "playoff_records": read_back(records, write_into_set(records, version, "playoff_records")),
        "standings": read_back(table, write_into_set(table, version, "standings")),
    }
    commit_table_set(spark, version)
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")


def league_tables_by_method(spark: SparkSession, tables_dir: str, method: str = "gap_tolerant") -> DataFrame:
    """Season records of every team from the game results of the chosen method, since the
    methods differ where the shot log is damaged. Playoff rows have no points."""
    return L.season_records(_team_games(spark, tables_dir, method))


def standings_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular-season home and away records per season and team."""
    return L.standings_by_side(_scoreboard_games(spark, tables_dir)).select(*L.SIDE_STANDING_COLUMNS)


def team_recent_form(spark: SparkSession, tables_dir: str, last: int = 10) -> DataFrame:
    """Wins and points of every team over its last ten regular-season games of a season."""
    return L.recent_form(L.match_points(_team_games(spark, tables_dir)), last).select(*L.FORM_COLUMNS)


def season_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How games end per season and game type: overtime decisions, draws, home wins."""
    return L.season_outcomes(_scoreboard_games(spark, tables_dir))


def season_goal_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and game type, goals scored against conceded: a check on the reduction."""
    return L.season_goal_balance(_team_games(spark, tables_dir))


def league_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shots, games, playoff records and standings rows, as metric/value rows.

    Games, playoff records and standings rows all come from one team-game aggregate by
    (season, team, game type): each game gives two team-games, and every (season, team)
    with a playoff or regular-season team-game is one row of the matching table.
    """
    shots = read_shots_from(spark, tables_dir, ["shotID"])
    per_team = _team_games(spark, tables_dir).groupBy("season", "teamCode", "isPlayOffGame").agg(
        F.count(F.lit(1)).alias("n")
    )
    sizes = per_team.agg(
        F.coalesce(F.call_function("div", F.sum("n"), F.lit(2)), F.lit(0)).cast("bigint").alias("games"),
        F.count_if(F.col("isPlayOffGame") == 1).alias("playoff_records"),
        F.count_if(F.col("isPlayOffGame") == 0).alias("standings"),
    )
    return union_all(
        shots.agg(F.count_distinct("shotID").alias("value")).select(F.lit("shots").alias("metric"), "value"),
        sizes.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                        for m in ("games", "playoff_records", "standings")
                    ]
                )
            )
        ),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, over a view named ``shots``.

DISTINCT_SHOTS_SQL = "SELECT DISTINCT * EXCLUDE (ingested_at, period, location, shotType, homeTeamWon) FROM shots"

GAMES_SCOREBOARD_SQL = f"""
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame,
  max(homeTeamGoals + CASE WHEN event = 'GOAL' AND team = 'HOME' THEN 1 ELSE 0 END)::INTEGER AS homeGoals,
  max(awayTeamGoals + CASE WHEN event = 'GOAL' AND team = 'AWAY' THEN 1 ELSE 0 END)::INTEGER AS awayGoals,
  coalesce(max(CASE WHEN event = 'GOAL' THEN time END), 0)::INTEGER AS lastGoalTime
FROM ({DISTINCT_SHOTS_SQL})
GROUP BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame
"""

GAMES_GOAL_COUNT_SQL = f"""
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame,
  count(*) FILTER (WHERE event = 'GOAL' AND team = 'HOME')::INTEGER AS homeGoals,
  count(*) FILTER (WHERE event = 'GOAL' AND team = 'AWAY')::INTEGER AS awayGoals,
  coalesce(max(time) FILTER (WHERE event = 'GOAL'), 0)::INTEGER AS lastGoalTime
FROM ({DISTINCT_SHOTS_SQL})
GROUP BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame
"""

GAMES_SCORELESS_SPLIT_SQL = f"""
SELECT *, CASE WHEN homeGoals + awayGoals = 0 THEN 'scoreless' ELSE 'scoring' END AS part
FROM ({GAMES_GOAL_COUNT_SQL})
"""

GAMES_GAP_TOLERANT_SQL = f"""
WITH s AS ({DISTINCT_SHOTS_SQL}),
t AS (SELECT *, homeTeamGoals + awayTeamGoals AS tot,
             max(homeTeamGoals + awayTeamGoals) OVER (PARTITION BY season, game_id) AS top FROM s),
low AS (SELECT season, game_id, max(time) FILTER (WHERE tot < top) AS lt FROM t GROUP BY season, game_id)
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame,
  (min([homeTeamGoals, awayTeamGoals])[1] + count(*) FILTER (WHERE event = 'GOAL' AND team = 'HOME'))::INTEGER AS homeGoals,
  (min([homeTeamGoals, awayTeamGoals])[2] + count(*) FILTER (WHERE event = 'GOAL' AND team = 'AWAY'))::INTEGER AS awayGoals,
  coalesce(max(CASE WHEN event = 'GOAL' THEN time ELSE lt END), 0)::INTEGER AS lastGoalTime
FROM t JOIN low USING (season, game_id)
WHERE tot = top
GROUP BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame
"""

GAMES_METHOD_AUDIT_SQL = f"""
SELECT b.season, b.game_id,
  b.homeGoals AS board_home, b.awayGoals AS board_away, b.lastGoalTime AS board_time,
  c.homeGoals AS count_home, c.awayGoals AS count_away, c.lastGoalTime AS count_time,
  g.homeGoals AS gap_home, g.awayGoals AS gap_away, g.lastGoalTime AS gap_time
FROM ({GAMES_SCOREBOARD_SQL}) b
JOIN ({GAMES_GOAL_COUNT_SQL}) c USING (season, game_id)
JOIN ({GAMES_GAP_TOLERANT_SQL}) g USING (season, game_id)
WHERE NOT (b.homeGoals = c.homeGoals AND b.homeGoals = g.homeGoals
       AND b.awayGoals = c.awayGoals AND b.awayGoals = g.awayGoals
       AND b.lastGoalTime = c.lastGoalTime AND b.lastGoalTime = g.lastGoalTime)
"""

GAME_LOOKUP_SQL = f"""
SELECT * FROM ({GAMES_SCOREBOARD_SQL})
WHERE (season, game_id) IN (SELECT (s, g) FROM (VALUES (2022, 20001), (2022, 20001), (2011, 30001), (2016, 20010), (1990, 1)) v(s, g))
"""

TEAM_GAMES_BY_SIDE_SQL = f"""
WITH g AS ({GAMES_SCOREBOARD_SQL})
SELECT season, game_id, 'home' AS side, homeTeamCode AS teamCode, isPlayOffGame,
       homeGoals AS goalsScored, awayGoals AS goalsConceded, lastGoalTime FROM g
UNION ALL
SELECT season, game_id, 'away' AS side, awayTeamCode AS teamCode, isPlayOffGame,
       awayGoals AS goalsScored, homeGoals AS goalsConceded, lastGoalTime FROM g
"""

TEAM_GAMES_SQL = f"""
SELECT season, game_id, teamCode, isPlayOffGame, goalsScored, goalsConceded, lastGoalTime
FROM ({TEAM_GAMES_BY_SIDE_SQL})
"""

PLAYOFF_RECORDS_SQL = f"""
SELECT season, teamCode, count(*)::BIGINT AS games,
  count(*) FILTER (WHERE goalsScored > goalsConceded)::BIGINT AS wins,
  count(*) FILTER (WHERE goalsScored < goalsConceded)::BIGINT AS losses
FROM ({TEAM_GAMES_SQL}) WHERE isPlayOffGame = 1
GROUP BY season, teamCode
"""

PLAYOFF_BEST_SQL = f"""
SELECT season, teamCode, games, wins, losses FROM ({PLAYOFF_RECORDS_SQL}) r
WHERE wins = (SELECT max(wins) FROM ({PLAYOFF_RECORDS_SQL}) r2 WHERE r2.season = r.season)
"""

PLAYOFF_BEST_IN_SEASON_SQL = f"""
SELECT * FROM ({PLAYOFF_RECORDS_SQL}) WHERE season = 2022 ORDER BY wins DESC, teamCode ASC LIMIT 1
"""

PLAYOFF_LEADERS_REPORT_SQL = f"""
SELECT b.*, coalesce(b.season = c.season AND b.teamCode = c.teamCode, false) AS chosen
FROM ({PLAYOFF_BEST_SQL}) b LEFT JOIN ({PLAYOFF_BEST_IN_SEASON_SQL}) c ON b.season = c.season
"""

PLAYOFF_DRAWN_GAMES_SQL = f"""
SELECT * FROM ({GAMES_SCOREBOARD_SQL}) WHERE isPlayOffGame = 1 AND homeGoals = awayGoals
"""

MATCH_POINTS_SQL = f"""
WITH p AS (
  SELECT season, game_id, teamCode, goalsScored, goalsConceded, lastGoalTime,
    (CASE WHEN goalsScored > goalsConceded AND lastGoalTime <= 3600 THEN 3
          WHEN goalsScored > goalsConceded THEN 2
          WHEN goalsScored = goalsConceded THEN 1
          WHEN lastGoalTime <= 3600 THEN 0
          ELSE 1 END)::INTEGER AS points
  FROM ({TEAM_GAMES_SQL}) WHERE isPlayOffGame = 0)
SELECT *, (CASE WHEN points >= 2 THEN 1 ELSE 0 END)::INTEGER AS win,
          (CASE WHEN points >= 2 THEN 0 ELSE 1 END)::INTEGER AS loss
FROM p
"""

STANDINGS_SQL = f"""
SELECT season, teamCode, count(*)::BIGINT AS games, sum(win)::BIGINT AS wins, sum(loss)::BIGINT AS losses,
  sum(goalsScored)::BIGINT AS goalsScored, sum(goalsConceded)::BIGINT AS goalsConceded,
  sum(points)::BIGINT AS points
FROM ({MATCH_POINTS_SQL}) GROUP BY season, teamCode
"""

STANDINGS_WORST_SQL = f"""
SELECT * FROM ({STANDINGS_SQL}) s
WHERE points = (SELECT min(points) FROM ({STANDINGS_SQL}) s2 WHERE s2.season = s.season)
"""

STANDINGS_WORST_IN_SEASON_SQL = f"""
SELECT * FROM ({STANDINGS_SQL}) WHERE season = 2022 ORDER BY points ASC, teamCode ASC LIMIT 1
"""

REGULAR_SEASON_WORST_REPORT_SQL = f"""
SELECT w.*, coalesce(w.season = c.season AND w.teamCode = c.teamCode, false) AS chosen
FROM ({STANDINGS_WORST_SQL}) w LEFT JOIN ({STANDINGS_WORST_IN_SEASON_SQL}) c ON w.season = c.season
"""

SEASON_GOAL_BALANCE_SQL = f"""
SELECT season, isPlayOffGame, count(DISTINCT game_id)::BIGINT AS games,
  sum(goalsScored)::BIGINT AS goals_scored, sum(goalsConceded)::BIGINT AS goals_conceded,
  sum(goalsScored) = sum(goalsConceded) AS balanced
FROM ({TEAM_GAMES_SQL}) GROUP BY season, isPlayOffGame
"""

LEAGUE_ROW_COUNTS_SQL = f"""
SELECT 'shots' AS metric, count(DISTINCT shotID)::BIGINT AS value FROM shots
UNION ALL SELECT 'games', count(*)::BIGINT FROM ({GAMES_SCOREBOARD_SQL})
UNION ALL SELECT 'playoff_records', count(*)::BIGINT FROM ({PLAYOFF_RECORDS_SQL})
UNION ALL SELECT 'standings', count(*)::BIGINT FROM ({STANDINGS_SQL})
"""

LEAGUE_TABLES_BUILD_SQL = f"""
SELECT 'games' AS "table", count(*)::BIGINT AS rows FROM ({GAMES_SCOREBOARD_SQL})
UNION ALL SELECT 'playoff_records', count(*)::BIGINT FROM ({PLAYOFF_RECORDS_SQL})
UNION ALL SELECT 'standings', count(*)::BIGINT FROM ({STANDINGS_SQL})
"""

SHOTS_LOAD_SQL = """
SELECT DISTINCT shotID, season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, time, team, event,
  homeTeamGoals, awayTeamGoals
FROM shots
WHERE season IS NOT NULL AND game_id IS NOT NULL AND time IS NOT NULL AND homeTeamCode IS NOT NULL
  AND awayTeamCode IS NOT NULL AND isPlayOffGame IN (0, 1) AND homeTeamGoals IS NOT NULL
  AND awayTeamGoals IS NOT NULL AND time >= 0 AND homeTeamGoals >= 0 AND awayTeamGoals >= 0
  AND team IN ('HOME', 'AWAY') AND event IN ('SHOT', 'GOAL', 'MISS')
"""

STANDINGS_BY_SIDE_SQL = f"""
WITH p AS (
  SELECT season, teamCode, side,
    CASE WHEN goalsScored > goalsConceded AND lastGoalTime <= 3600 THEN 3
         WHEN goalsScored > goalsConceded THEN 2
         WHEN goalsScored = goalsConceded THEN 1
         WHEN lastGoalTime <= 3600 THEN 0
         ELSE 1 END AS points
  FROM ({TEAM_GAMES_BY_SIDE_SQL}) WHERE isPlayOffGame = 0)
SELECT season, teamCode, side, count(*)::BIGINT AS games,
  count(*) FILTER (WHERE points >= 2)::BIGINT AS wins,
  count(*) FILTER (WHERE points < 2)::BIGINT AS losses,
  sum(points)::BIGINT AS points
FROM p GROUP BY season, teamCode, side
"""

SEASON_OUTCOMES_SQL = f"""
SELECT season, isPlayOffGame, count(*)::BIGINT AS games,
  count(*) FILTER (WHERE homeGoals <> awayGoals AND lastGoalTime > 3600)::BIGINT AS overtime_decided,
  count(*) FILTER (WHERE homeGoals = awayGoals)::BIGINT AS drawn,
  count(*) FILTER (WHERE homeGoals > awayGoals)::BIGINT AS home_wins
FROM ({GAMES_SCOREBOARD_SQL}) GROUP BY season, isPlayOffGame
"""

TEAM_RECENT_FORM_SQL = f"""
SELECT season, teamCode, count(*)::BIGINT AS games, sum(win)::BIGINT AS wins, sum(points)::BIGINT AS points
FROM (SELECT *, row_number() OVER (PARTITION BY season, teamCode ORDER BY game_id DESC) AS n
      FROM ({MATCH_POINTS_SQL}))
WHERE n <= 10
GROUP BY season, teamCode
"""
