"""Building jobs: load, distances, K-Means clustering and the drill-down report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.functions.geo import grid_cell
from nordlys.operators import clustering as C
from nordlys.operators.neighbours import nearest_buildings, unlikely_postal_codes
from nordlys.operators.settlements import settlements
from nordlys.sources.buildings import BUILDING_COLUMNS, LAT, LON, read_buildings_from, split_usable_buildings
from nordlys.sources.tables import job_dir, write_table

# The anchor building of the clustering jobs and the postal code whose share is reported.
ANCHOR = "100012345N"
POSTAL_CODE = "34260"


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_usable_buildings(read_buildings_from(spark, tables_dir))[0].select(*BUILDING_COLUMNS)


def _grid_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable buildings labelled by their grid cell (4 rows and 2 columns per degree)."""
    return _usable(spark, tables_dir).withColumn("cluster", grid_cell(F.col(LAT), F.col(LON)))


def buildings_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable buildings, one row each; rows without a position are written to a quarantine."""
    usable, quarantine = split_usable_buildings(read_buildings_from(spark, tables_dir))
    write_table(quarantine, out_dir or job_dir(spark, "buildings_quarantine"))
    return usable.select(*BUILDING_COLUMNS)


def building_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable building with its [latitude, longitude] position vector."""
    return C.with_features(_usable(spark, tables_dir)).select("building_id", "postal_code", "features")


def building_distance_to_anchor(spark: SparkSession, tables_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """Distance in kilometres from every usable building to the anchor building."""
    return C.distances_to_anchor(_usable(spark, tables_dir), anchor).select("building_id", "distance_km")


def buildings_near_anchor(
    spark: SparkSession, tables_dir: str, anchor: str = ANCHOR, radius_km: float = 3.0
) -> DataFrame:
    """Usable buildings within ``radius_km`` of the anchor building."""
    near = C.distances_to_anchor(_usable(spark, tables_dir), anchor)
    return near.where(F.col("distance_km") <= radius_km).select("building_id", "postal_code", "distance_km")


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = 7, seed: int = 1) -> DataFrame:
    """Usable buildings labelled by seeded K-Means on their positions."""
    return C.kmeans_assign(_usable(spark, tables_dir), k, seed).assigned.select(*BUILDING_COLUMNS, "prediction")


def kmeans_summary(spark: SparkSession, tables_dir: str, k: int = 7, seed: int = 1) -> DataFrame:
    """Centre and size of each K-Means cluster of the usable buildings."""
    assigned = C.kmeans_assign(_usable(spark, tables_dir), k, seed).assigned
    return C.cluster_summary(assigned)


def cluster_of_anchor(spark: SparkSession, tables_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """Buildings in the anchor's grid cell (any label column works with the operator)."""
    cluster = C.cluster_of_anchor(_grid_labelled(spark, tables_dir), anchor, "cluster")
    return cluster.select(*BUILDING_COLUMNS, "cluster")


def cluster_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid cell: centre, members and the largest member-to-centre distance."""
    return C.cluster_radius(_grid_labelled(spark, tables_dir), "cluster")


def cluster_share(
    spark: SparkSession, tables_dir: str, anchor: str = ANCHOR, postal_code: str = POSTAL_CODE
) -> DataFrame:
    """Size of the anchor's grid cell, its members with a postal code, and their share."""
    cluster = C.cluster_of_anchor(_grid_labelled(spark, tables_dir), anchor, "cluster")
    return C.cluster_share(cluster, postal_code)


def _drilldown(
    spark: SparkSession, tables_dir: str, anchor: str, start_k: int, max_km: float, seed: int
) -> C.Drilldown:
    return C.drilldown(_usable(spark, tables_dir), anchor, start_k, max_km, seed)


def cluster_drilldown(
    spark: SparkSession, tables_dir: str, anchor: str = ANCHOR, start_k: int = 7, max_km: float = 3.0, seed: int = 1
) -> DataFrame:
    """The anchor's compact cluster after re-clustering with fewer clusters each round."""
    return _drilldown(spark, tables_dir, anchor, start_k, max_km, seed).kept.select(*BUILDING_COLUMNS)


def cluster_drilldown_trace(
    spark: SparkSession, tables_dir: str, anchor: str = ANCHOR, start_k: int = 7, max_km: float = 3.0, seed: int = 1
) -> DataFrame:
    """One row per drill-down round: k, buildings before and after, and the radius."""
    trace = _drilldown(spark, tables_dir, anchor, start_k, max_km, seed).trace
    return spark.createDataFrame(trace, C.TRACE_SCHEMA)


def building_drilldown_report(
    spark: SparkSession,
    tables_dir: str,
    anchor: str = ANCHOR,
    start_k: int = 7,
    max_km: float = 3.0,
    seed: int = 1,
    postal_code: str = POSTAL_CODE,
) -> DataFrame:
    """Drill down to the anchor's compact cluster; report its size, postal-code share
    and the number of rounds (each round is logged)."""
    result = _drilldown(spark, tables_dir, anchor, start_k, max_km, seed)
    return C.cluster_share(result.kept, postal_code).withColumn("rounds", F.lit(len(result.trace)).cast("int"))


def building_settlements(spark: SparkSession, tables_dir: str, max_gap_km: float = 0.2) -> DataFrame:
    """Every usable building's settlement: all that chains of buildings at most
    ``max_gap_km`` apart link, named after its smallest building_id."""
    return settlements(_usable(spark, tables_dir), max_gap_km)


def building_neighbours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other buildings of every usable building, with their distance."""
    buildings = _usable(spark, tables_dir)
    return nearest_buildings(buildings, buildings, k)


def postal_code_check(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Usable buildings whose postal code is missing or unlike those of the ``k`` nearest
    buildings that have one, with the code that most of these have."""
    return unlikely_postal_codes(_usable(spark, tables_dir), k)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view named ``buildings``.

USABLE_BUILDINGS_SQL = """
SELECT DISTINCT building_id, postal_code, latitude_wgs84, longitude_wgs84 FROM buildings
WHERE latitude_wgs84 IS NOT NULL AND longitude_wgs84 IS NOT NULL
"""

BUILDING_FEATURES_SQL = f"""
SELECT building_id, postal_code, [latitude_wgs84, longitude_wgs84] AS features FROM ({USABLE_BUILDINGS_SQL})
"""


def _distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"least(greatest(sin(pow(radians({lat2}) - radians({lat1}), 2) / 4)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * sin(pow(radians({lon2}) - radians({lon1}), 2) / 4), 0), 1)"
    )
    return f"2 * 6378.1 * atan2(sqrt({a}), sqrt(1 - {a}))"


_ANCHOR_SQL = f"(SELECT latitude_wgs84 AS alat, longitude_wgs84 AS alon FROM ({USABLE_BUILDINGS_SQL}) WHERE building_id = '{ANCHOR}')"

BUILDING_DISTANCE_TO_ANCHOR_SQL = f"""
SELECT building_id, {_distance_sql('alat', 'alon', 'latitude_wgs84', 'longitude_wgs84')} AS distance_km
FROM ({USABLE_BUILDINGS_SQL}), {_ANCHOR_SQL}
"""

BUILDINGS_NEAR_ANCHOR_SQL = f"""
SELECT building_id, postal_code, distance_km FROM (
  SELECT building_id, postal_code, {_distance_sql('alat', 'alon', 'latitude_wgs84', 'longitude_wgs84')} AS distance_km
  FROM ({USABLE_BUILDINGS_SQL}), {_ANCHOR_SQL})
WHERE distance_km <= 3.0
"""

GRID_LABELLED_SQL = f"""
SELECT *, (1000 * floor(4 * latitude_wgs84) + floor(2 * longitude_wgs84))::BIGINT AS cluster
FROM ({USABLE_BUILDINGS_SQL})
"""

CLUSTER_OF_ANCHOR_SQL = f"""
SELECT * FROM ({GRID_LABELLED_SQL})
WHERE cluster = (SELECT cluster FROM ({GRID_LABELLED_SQL}) WHERE building_id = '{ANCHOR}')
"""

CLUSTER_RADIUS_SQL = f"""
WITH l AS ({GRID_LABELLED_SQL}),
c AS (SELECT cluster, avg(latitude_wgs84) AS clat, avg(longitude_wgs84) AS clon, count(*)::BIGINT AS members
      FROM l GROUP BY cluster)
SELECT c.cluster, clat AS center_latitude, clon AS center_longitude, members,
  max({_distance_sql('clat', 'clon', 'latitude_wgs84', 'longitude_wgs84')}) AS max_distance_km
FROM l JOIN c USING (cluster)
GROUP BY c.cluster, clat, clon, members
"""

CLUSTER_SHARE_SQL = f"""
SELECT count(*)::BIGINT AS members,
  count(*) FILTER (WHERE postal_code = '{POSTAL_CODE}')::BIGINT AS in_postal,
  ((count(*) FILTER (WHERE postal_code = '{POSTAL_CODE}') * 20000 + count(*)) // (2 * count(*)))::DOUBLE / 100 AS share_percent
FROM ({CLUSTER_OF_ANCHOR_SQL})
"""
