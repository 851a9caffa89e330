"""League tables from game results: team-games, playoff records, points and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordlys.functions.numeric import case_when
from nordlys.operators.relational import first_row, keep_extreme

TEAM_GAME_COLUMNS = [
    "season",
    "game_id",
    "teamCode",
    "isPlayOffGame",
    "goalsScored",
    "goalsConceded",
    "lastGoalTime",
]
RECORD_COLUMNS = ["season", "teamCode", "games", "wins", "losses"]
POINT_COLUMNS = [
    "season",
    "game_id",
    "teamCode",
    "goalsScored",
    "goalsConceded",
    "lastGoalTime",
    "points",
    "win",
    "loss",
]
STANDING_COLUMNS = [
    "season",
    "teamCode",
    "games",
    "wins",
    "losses",
    "goalsScored",
    "goalsConceded",
    "points",
]

# Seconds of regulation time; a last goal later than this was scored in overtime.
REGULATION_SECONDS = 3600


def _side(side: str, team: str, scored: str, conceded: str) -> F.Column:
    return F.struct(
        F.lit(side).alias("side"),
        F.col(team).alias("teamCode"),
        F.col(scored).alias("goalsScored"),
        F.col(conceded).alias("goalsConceded"),
    )


def team_games_by_side(games: DataFrame, side: str = "both") -> DataFrame:
    """Each game seen from the home side, the away side, or both (two rows per game).

    Both sides are produced in one pass over the games with ``inline``, not with a union
    that would read the games twice.
    """
    home = _side("home", "homeTeamCode", "homeGoals", "awayGoals")
    away = _side("away", "awayTeamCode", "awayGoals", "homeGoals")
    picked = {"home": [home], "away": [away], "both": [home, away]}
    if side not in picked:
        raise ValueError(f"side must be home, away or both, not {side!r}")
    return games.select(
        "season",
        "game_id",
        "isPlayOffGame",
        "lastGoalTime",
        F.inline(F.array(*picked[side])),
    ).select("season", "game_id", "side", *TEAM_GAME_COLUMNS[2:])


def team_games(games: DataFrame) -> DataFrame:
    """Two rows per game, one for each team, with goals scored and conceded."""
    return team_games_by_side(games, "both").select(*TEAM_GAME_COLUMNS)


def playoff_records(team_games_df: DataFrame) -> DataFrame:
    """Playoff games, wins and losses per season and team; a draw is neither."""
    return (
        team_games_df.where(F.col("isPlayOffGame") == 1)
        .groupBy("season", "teamCode")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("goalsScored") > F.col("goalsConceded")).alias("wins"),
            F.count_if(F.col("goalsScored") < F.col("goalsConceded")).alias("losses"),
        )
    )


def playoff_best(records: DataFrame) -> DataFrame:
    """Per season, every team with the most playoff wins."""
    return keep_extreme(records, ["season"], "wins", largest=True).select(*RECORD_COLUMNS)


def playoff_best_in_season(records: DataFrame, season: int = 2022) -> DataFrame:
    """The best playoff team of one season; ties go to the smallest team code."""
    return first_row(
        records.where(F.col("season") == season),
        [F.col("wins").desc(), F.col("teamCode").asc()],
    ).select(*RECORD_COLUMNS)


def with_points(team_games_df: DataFrame, regulation: int = REGULATION_SECONDS) -> DataFrame:
    """Regular-season team-games with points, win and loss (see :func:`rate_games`)."""
    return rate_games(team_games_df.where(F.col("isPlayOffGame") == 0), regulation)


def rate_games(team_games_df: DataFrame, regulation: int = REGULATION_SECONDS) -> DataFrame:
    """Add points, win and loss to team-games (3/2/1/0 scheme).

    A win in regulation is 3 points and in overtime 2; a draw and an overtime loss are
    1; a regulation loss is 0. A draw counts as a loss, so games = wins + losses.
    """
    scored, conceded = F.col("goalsScored"), F.col("goalsConceded")
    in_regulation = F.col("lastGoalTime") <= regulation
    points = case_when(
        [
            ((scored > conceded) & in_regulation, 3),
            (scored > conceded, 2),
            (scored == conceded, 1),
            (in_regulation, 0),
        ],
        1,
    )
    win = F.when(points >= 2, F.lit(1)).otherwise(F.lit(0))
    return (
        team_games_df.withColumn("points", points)
        .withColumn("win", win)
        .withColumn("loss", F.lit(1) - F.col("win"))
    )


def match_points(team_games_df: DataFrame, regulation: int = REGULATION_SECONDS) -> DataFrame:
    """Points and win/loss for each regular-season team-game under the 3/2/1/0 scheme."""
    return with_points(team_games_df, regulation).select(*POINT_COLUMNS)


def standings(points: DataFrame) -> DataFrame:
    """Regular-season table per season and team."""
    return points.groupBy("season", "teamCode").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.sum("goalsScored").cast("bigint").alias("goalsScored"),
        F.sum("goalsConceded").cast("bigint").alias("goalsConceded"),
        F.sum("points").cast("bigint").alias("points"),
    )


def season_records(team_games_df: DataFrame, regulation: int = REGULATION_SECONDS) -> DataFrame:
    """Games, wins, losses, goals and points per season, team and game type; only
    regular-season games give points, and only there a drawn game counts as a loss."""
    sums = ["goalsScored", "goalsConceded", "points"]
    regular = F.col("isPlayOffGame") == 0
    return (
        rate_games(team_games_df, regulation)
        .groupBy("season", "teamCode", "isPlayOffGame")
        .agg(
            F.count("*").alias("games"),
            F.sum("win").cast("bigint").alias("wins"),
            F.count_if((F.col("loss") == 1) & (regular | (F.col("goalsScored") != F.col("goalsConceded")))).alias("losses"),
            *[F.sum(c).cast("bigint").alias(c) for c in sums],
        )
        .withColumn("points", F.when(regular, F.col("points")))
    )


def standings_worst(table: DataFrame) -> DataFrame:
    """Per season, every team with the fewest points."""
    return keep_extreme(table, ["season"], "points", largest=False).select(*STANDING_COLUMNS)


def standings_worst_in_season(table: DataFrame, season: int = 2022) -> DataFrame:
    """The worst team of one season; ties go to the smallest team code."""
    return first_row(
        table.where(F.col("season") == season),
        [F.col("points").asc(), F.col("teamCode").asc()],
    ).select(*STANDING_COLUMNS)


def mark_chosen(leaders: DataFrame, season: int, measure: str, largest: bool) -> DataFrame:
    """Add ``chosen``: true on the one leader row of ``season`` that wins the tie-break
    (smallest team code), computed with a window over the small leaders table."""
    order = F.col(measure).desc() if largest else F.col(measure).asc()
    w = Window.partitionBy("season").orderBy(order, F.col("teamCode").asc())
    return leaders.withColumn(
        "chosen", (F.col("season") == F.lit(season)) & (F.row_number().over(w) == 1)
    )


SIDE_STANDING_COLUMNS = ["season", "teamCode", "side", "games", "wins", "losses", "points"]


def standings_by_side(games: DataFrame, regulation: int = REGULATION_SECONDS) -> DataFrame:
    """Regular-season record of every team at home and away, from one pass over games."""
    pts = with_points(team_games_by_side(games, "both"), regulation)
    return pts.groupBy("season", "teamCode", "side").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.sum("points").cast("bigint").alias("points"),
    )


FORM_COLUMNS = ["season", "teamCode", "games", "wins", "points"]


def recent_form(points: DataFrame, last: int = 10) -> DataFrame:
    """Per season and team, wins and points over its ``last`` regular-season games in
    game-number order (fewer when the team played fewer). ``row_number() <= last`` lets
    Spark keep only each team's latest games per partition before the shuffle."""
    w = Window.partitionBy("season", "teamCode").orderBy(F.col("game_id").desc())
    latest = points.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= last)
    return latest.groupBy("season", "teamCode").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("points").cast("bigint").alias("points"),
    )


def season_outcomes(games: DataFrame, regulation: int = REGULATION_SECONDS) -> DataFrame:
    """Per season and game type: games, games decided after regulation time, drawn
    games and home wins."""
    decided = F.col("homeGoals") != F.col("awayGoals")
    return games.groupBy("season", "isPlayOffGame").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(decided & (F.col("lastGoalTime") > regulation)).alias("overtime_decided"),
        F.count_if(~decided).alias("drawn"),
        F.count_if(F.col("homeGoals") > F.col("awayGoals")).alias("home_wins"),
    )


def season_goal_balance(team_games_df: DataFrame) -> DataFrame:
    """Per season and game type, goals scored against goals conceded; always balanced."""
    return (
        team_games_df.groupBy("season", "isPlayOffGame")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.sum("goalsScored").cast("bigint").alias("goals_scored"),
            F.sum("goalsConceded").cast("bigint").alias("goals_conceded"),
        )
        .withColumn("balanced", F.col("goals_scored") == F.col("goals_conceded"))
    )
