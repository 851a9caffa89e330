"""Buildings with a postal code and a WGS84 position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.sources.tables import table_path

BUILDINGS_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude_wgs84", T.DoubleType()),
        T.StructField("longitude_wgs84", T.DoubleType()),
    ]
)
BUILDING_COLUMNS = [f.name for f in BUILDINGS_SCHEMA.fields]
LAT, LON = "latitude_wgs84", "longitude_wgs84"


def read_buildings(spark: SparkSession, path: str) -> DataFrame:
    """Read the four needed columns under their declared types."""
    return spark.read.schema(BUILDINGS_SCHEMA).parquet(path).select(*BUILDING_COLUMNS)


def read_buildings_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_buildings(spark, table_path(tables_dir, "buildings"))


def split_usable_buildings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable buildings, one row per ``building_id``, and a quarantine of the rest.

    A building is usable when both coordinates are present. Copies of a building are
    equal, so any copy survives. Null postal codes stay null and swapped coordinates are
    kept as they are. Copies are removed as exact duplicates of the four columns, which
    keeps the aggregation hash-based.
    """
    has_position = F.col(LAT).isNotNull() & F.col(LON).isNotNull()
    usable = df.where(has_position).select(*BUILDING_COLUMNS).distinct()
    quarantine = df.where(~has_position).withColumn("reason", F.lit("missing position"))
    return usable, quarantine
