"""The hockey shot feed: one row per shot, with the score *before* the shot.

A game is identified by ``(season, game_id)``; ``game_id`` repeats across seasons. The
feed is delivered at least once, so a shot can appear more than once; copies share the
``shotID`` and are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.sources.tables import table_path

SHOTS_SCHEMA = T.StructType(
    [
        T.StructField("shotID", T.LongType()),
        T.StructField("homeTeamCode", T.StringType()),
        T.StructField("awayTeamCode", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("isPlayOffGame", T.IntegerType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("homeTeamGoals", T.IntegerType()),
        T.StructField("awayTeamGoals", T.IntegerType()),
        T.StructField("homeTeamWon", T.IntegerType()),
        T.StructField("shotType", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The columns the league jobs use, in their output order.
LEAGUE_COLUMNS = [
    "shotID",
    "season",
    "game_id",
    "homeTeamCode",
    "awayTeamCode",
    "isPlayOffGame",
    "time",
    "team",
    "event",
    "homeTeamGoals",
    "awayTeamGoals",
]

GAME_KEY = ["season", "game_id"]
# Attributes that are constant within a game; grouping by them as well keeps the
# aggregation hash-based (strings in the key, not in the buffer).
GAME_ATTRS = ["homeTeamCode", "awayTeamCode", "isPlayOffGame"]

HOME, AWAY = "HOME", "AWAY"
GOAL = "GOAL"
SIDES = [HOME, AWAY]
EVENTS = ["SHOT", GOAL, "MISS"]


def read_shots(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read the shot feed under its declared schema, keeping ``columns``.

    Only the kept columns reach the Parquet ``ReadSchema``.
    """
    df = spark.read.schema(SHOTS_SCHEMA).parquet(path)
    return df.select(*(columns or LEAGUE_COLUMNS))


def read_shots_from(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_shots(spark, table_path(tables_dir, "shots"), columns)


def shot_problem() -> Column:
    """Why a shot row is unusable, or null when it is valid.

    The first failing rule names the reason. Case matters and nothing is trimmed.
    """
    required = [
        "season",
        "game_id",
        "time",
        "homeTeamCode",
        "awayTeamCode",
        "isPlayOffGame",
        "homeTeamGoals",
        "awayTeamGoals",
    ]
    expr = None
    for name in required:
        cond = F.col(name).isNull()
        expr = F.when(cond, F.lit(f"null {name}")) if expr is None else expr.when(cond, F.lit(f"null {name}"))
    checks = [
        (~F.col("isPlayOffGame").isin(0, 1), "isPlayOffGame not 0 or 1"),
        (F.col("time") < 0, "negative time"),
        ((F.col("homeTeamGoals") < 0) | (F.col("awayTeamGoals") < 0), "negative score"),
        (F.col("team").isNull() | ~F.col("team").isin(*SIDES), "unknown team side"),
        (F.col("event").isNull() | ~F.col("event").isin(*EVENTS), "unknown event"),
    ]
    for cond, reason in checks:
        expr = expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def split_valid_shots(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split shots into valid rows and a quarantine of the rest with a ``reason``."""
    tagged = df.withColumn("reason", shot_problem())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def drop_redelivered(df: DataFrame) -> DataFrame:
    """One row per ``shotID``.

    Copies of a shot are equal in every column, so removing exact duplicates removes the
    re-deliveries. Deduplicating on the whole row keeps the aggregation hash-based (no
    string carried through ``first``), and with ``shotID`` in the key even a game holding
    a large share of the feed is spread over many tasks.
    """
    return df.distinct()
