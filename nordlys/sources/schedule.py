"""The published schedule: start times of games, with the entries that postponed games left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.sources.shots import GAME_KEY
from nordlys.sources.tables import table_path

SCHEDULE_SCHEMA = "start_id long, season int, game_id long, starts_at timestamp"


def read_starts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each scheduled game: its last known start, null when none was set."""
    entries = spark.read.schema(SCHEDULE_SCHEMA).parquet(table_path(tables_dir, "game_starts"))
    return entries.groupBy(*GAME_KEY).agg(F.max("starts_at").alias("starts_at"))
