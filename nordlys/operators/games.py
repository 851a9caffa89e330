"""Game results from the shot log.

Scores in the log are the scores *before* each shot and some rows (GOAL rows included)
may be missing, so a final score can be read in several ways:

* :func:`scoreboard` - the highest score after any shot. It recovers a missing goal when
  a later shot shows it, though not the goal's time. Every aggregate is a maximum, so a
  re-delivered shot cannot change it and no deduplication shuffle is needed: the shots
  are reduced with map-side partial aggregation and only per-game partials travel.
* :func:`goal_count` - the number of GOAL rows per side. Missing goals are lost.
* :func:`gap_tolerant` - the prior score of the rows at the game's highest prior total,
  plus the GOAL rows among them, with an estimated last goal time.

On a complete log the three agree; :func:`method_audit` lists the games where they do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordlys.sources.shots import AWAY, GAME_ATTRS, GAME_KEY, GOAL, HOME

GAME_COLUMNS = [*GAME_KEY, *GAME_ATTRS, "homeGoals", "awayGoals", "lastGoalTime"]
_KEYS = [*GAME_KEY, *GAME_ATTRS]


def _is_goal():
    return F.col("event") == GOAL


def _side_goal(side: str):
    return _is_goal() & (F.col("team") == side)


def scoreboard(shots: DataFrame) -> DataFrame:
    """One row per game: the highest score after any shot and the last GOAL time (0 if none)."""
    return shots.groupBy(*_KEYS).agg(
        F.max(F.col("homeTeamGoals") + F.when(_side_goal(HOME), 1).otherwise(0)).alias("homeGoals"),
        F.max(F.col("awayTeamGoals") + F.when(_side_goal(AWAY), 1).otherwise(0)).alias("awayGoals"),
        F.coalesce(F.max(F.when(_is_goal(), F.col("time"))), F.lit(0)).alias("lastGoalTime"),
    )


_LOW32 = 1 << 32
_BIAS = 1 << 31


def _pack_score(home: F.Column, away: F.Column) -> F.Column:
    """An order-preserving long for the pair (home, away): ``min`` over it is the
    lexicographically smallest pair, and a plain long keeps the aggregation hash-based."""
    return home.cast("long") * F.lit(_LOW32) + (away.cast("long") + F.lit(_BIAS))


def _unpack_home(packed: F.Column) -> F.Column:
    return F.shiftright(packed, 32).cast("int")


def _unpack_away(packed: F.Column) -> F.Column:
    return ((packed.bitwiseAND(F.lit(_LOW32 - 1))) - F.lit(_BIAS)).cast("int")


def per_total_summary(shots: DataFrame) -> DataFrame:
    """One row per game and prior total (home + away before the shot), the common input of
    the counting and gap-tolerant methods.

    The first aggregation groups GOAL rows by their shotID, which drops re-delivered goals
    in the same pass, while all other rows of a (game, total) collapse into one group
    map-side; so the shot log is scanned once and only partial aggregates are shuffled.
    Columns: the game key and attributes, ``_total``, ``_prior`` (smallest (home, away)
    prior score, packed into a long), ``_max_time``, ``_goal_time`` (latest GOAL time), ``_has_other`` (1 when a
    non-GOAL row exists), ``_board_home``/``_board_away`` (highest score after a shot) and
    ``_home_goals``/``_away_goals`` (distinct GOAL rows per side).
    """
    goal = _is_goal()
    total = (F.col("homeTeamGoals") + F.col("awayTeamGoals")).alias("_total")
    per_shot = shots.groupBy(
        *_KEYS,
        total,
        F.when(goal, F.col("shotID")).alias("_goal_id"),
        F.when(goal, F.when(F.col("team") == HOME, F.lit(1)).when(F.col("team") == AWAY, F.lit(2))).alias("_goal_side"),
    ).agg(
        F.min(_pack_score(F.col("homeTeamGoals"), F.col("awayTeamGoals"))).alias("_prior"),
        F.max("time").alias("_max_time"),
        F.max(F.when(goal, F.col("time"))).alias("_goal_time"),
        F.max(F.when(goal, F.lit(0)).otherwise(F.lit(1))).alias("_has_other"),
        F.max(F.col("homeTeamGoals") + F.when(_side_goal(HOME), 1).otherwise(0)).alias("_board_home"),
        F.max(F.col("awayTeamGoals") + F.when(_side_goal(AWAY), 1).otherwise(0)).alias("_board_away"),
    )
    return per_shot.groupBy(*_KEYS, "_total").agg(
        F.min("_prior").alias("_prior"),
        F.max("_max_time").alias("_max_time"),
        F.max("_goal_time").alias("_goal_time"),
        F.max("_has_other").alias("_has_other"),
        F.max("_board_home").alias("_board_home"),
        F.max("_board_away").alias("_board_away"),
        F.count_if(F.col("_goal_side") == 1).cast("int").alias("_home_goals"),
        F.count_if(F.col("_goal_side") == 2).cast("int").alias("_away_goals"),
    )


def goal_count(shots: DataFrame) -> DataFrame:
    """One row per game: goals are the number of distinct GOAL rows of each side."""
    return per_total_summary(shots).groupBy(*_KEYS).agg(
        F.sum("_home_goals").cast("int").alias("homeGoals"),
        F.sum("_away_goals").cast("int").alias("awayGoals"),
        F.coalesce(F.max("_goal_time"), F.lit(0)).alias("lastGoalTime"),
    )


SCORELESS, SCORING = "scoreless", "scoring"


def scoreless_split(shots: DataFrame, part: str = "all") -> DataFrame:
    """Goal-count results labelled ``scoreless`` (no GOAL row) or ``scoring``.

    ``part`` selects ``all``, ``scoreless`` or ``scoring``; with ``all``, dropping the
    label gives exactly :func:`goal_count`.
    """
    if part not in ("all", SCORELESS, SCORING):
        raise ValueError(f"part must be all, {SCORELESS} or {SCORING}, not {part!r}")
    labelled = goal_count(shots).withColumn(
        "part",
        F.when((F.col("homeGoals") + F.col("awayGoals")) == 0, F.lit(SCORELESS)).otherwise(F.lit(SCORING)),
    )
    if part != "all":
        labelled = labelled.where(F.col("part") == part)
    return labelled


def _all_methods(shots: DataFrame) -> DataFrame:
    """Per game, the three results side by side, from one window pass over the summary.

    ``P`` is the set of rows whose prior total is the game's highest. The gap-tolerant
    score is the smallest prior (home, away) pair on ``P`` plus the distinct GOAL rows of
    ``P``; its last goal time is the largest, over ``P``, of the row's time for a GOAL row
    and otherwise the latest time of any row at a lower total, 0 when neither exists.
    """
    w = Window.partitionBy(*_KEYS)
    top = F.max("_total").over(w)
    lower_time = F.max(F.when(F.col("_total") < top, F.col("_max_time"))).over(w)
    s = (
        per_total_summary(shots)
        .withColumn("_top", top)
        .withColumn("_lower_time", lower_time)
        .withColumn("board_home", F.max("_board_home").over(w))
        .withColumn("board_away", F.max("_board_away").over(w))
        .withColumn("board_time", F.coalesce(F.max("_goal_time").over(w), F.lit(0)))
        .withColumn("count_home", F.sum("_home_goals").over(w).cast("int"))
        .withColumn("count_away", F.sum("_away_goals").over(w).cast("int"))
        .where(F.col("_total") == F.col("_top"))
    )
    return s.select(
        *_KEYS,
        "board_home",
        "board_away",
        "board_time",
        "count_home",
        "count_away",
        F.col("board_time").alias("count_time"),
        (_unpack_home(F.col("_prior")) + F.col("_home_goals")).alias("gap_home"),
        (_unpack_away(F.col("_prior")) + F.col("_away_goals")).alias("gap_away"),
        F.coalesce(
            F.greatest(F.col("_goal_time"), F.when(F.col("_has_other") == 1, F.col("_lower_time"))),
            F.lit(0),
        ).alias("gap_time"),
    )


def gap_tolerant(shots: DataFrame) -> DataFrame:
    """Results that tolerate missing GOAL rows (see :func:`_all_methods`)."""
    return _all_methods(shots).select(
        *_KEYS,
        F.col("gap_home").alias("homeGoals"),
        F.col("gap_away").alias("awayGoals"),
        F.col("gap_time").alias("lastGoalTime"),
    )


AUDIT_COLUMNS = [
    "season",
    "game_id",
    "board_home",
    "board_away",
    "board_time",
    "count_home",
    "count_away",
    "count_time",
    "gap_home",
    "gap_away",
    "gap_time",
]


def method_audit(shots: DataFrame) -> DataFrame:
    """Games whose (home, away, last goal time) differ between the three methods; the shot
    log is scanned once for all three."""
    same = F.lit(True)
    for part in ("home", "away", "time"):
        board = F.col(f"board_{part}")
        same = same & (board == F.col(f"count_{part}")) & (board == F.col(f"gap_{part}"))
    return _all_methods(shots).where(~same).select(*AUDIT_COLUMNS)


def drawn_playoff_games(games: DataFrame) -> DataFrame:
    """Playoff games recorded as a draw, which point to missing shots."""
    return games.where((F.col("isPlayOffGame") == 1) & (F.col("homeGoals") == F.col("awayGoals")))


def merge_scoreboards(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold the scoreboard of newly arrived shots into an existing games table.

    The scoreboard is a per-game maximum, so the result of old and new shots together is
    the column-wise maximum of the two partial results: earlier shots never need to be
    read again. Games without new shots keep their row unchanged; new games are added.
    """
    d = delta.select(
        *_KEYS,
        F.col("homeGoals").alias("_dh"),
        F.col("awayGoals").alias("_da"),
        F.col("lastGoalTime").alias("_dt"),
    )
    merged = current.join(d, _KEYS, "full_outer")
    return merged.select(
        *_KEYS,
        F.greatest("homeGoals", "_dh").alias("homeGoals"),
        F.greatest("awayGoals", "_da").alias("awayGoals"),
        F.greatest("lastGoalTime", "_dt").alias("lastGoalTime"),
    )
