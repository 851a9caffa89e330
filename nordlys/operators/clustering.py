"""Geographic clustering of buildings: K-Means labels, cluster statistics and the
drill-down that narrows to the anchor building's compact cluster.

Positions are clustered in raw degrees ([latitude, longitude]) with squared Euclidean
distance, and cluster sizes are measured in kilometres with :func:`distance_km`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.functions.geo import SMALL_ANGLE, distance_km
from nordlys.functions.numeric import ratio_half_up
from nordlys.operators.relational import filter_by_scalar
from nordlys.sources.buildings import BUILDING_COLUMNS, LAT, LON
from nordlys.sources.tables import shared_dir

log = logging.getLogger(__name__)

# K-Means|| sampling depends on partitioning, so fits use a layout fixed by the data
# alone (hash of building_id, sorted within partitions, a partition count derived from the
# row count): a seed then gives the same clustering on any cluster size.
MIN_FIT_PARTITIONS = 16
ROWS_PER_FIT_PARTITION = 2_000_000
# Lloyd iterations stop once no centre moves more than TOLERANCE degrees (about 0.1 m),
# well inside the 1e-4 degree agreement between members and their cluster means.
MAX_ITER = 200
TOLERANCE = 1e-6


def with_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the two-element position [latitude, longitude] in degrees."""
    return df.withColumn("features", F.array(F.col(LAT), F.col(LON)))


def fit_partitions(rows: int) -> int:
    """Partition count of the fit layout for ``rows`` buildings."""
    return max(MIN_FIT_PARTITIONS, -(-rows // ROWS_PER_FIT_PARTITION))


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.array(F.col(LAT), F.col(LON))))


def _fit_layout(df: DataFrame, partitions: int) -> DataFrame:
    return (
        df.repartition(partitions, "building_id")
        .sortWithinPartitions("building_id")
        .transform(_with_vector)
    )


@dataclass
class Clustering:
    """A fitted model and the labelled buildings (``prediction`` column)."""

    model: KMeansModel
    assigned: DataFrame


def kmeans_assign(
    buildings: DataFrame,
    k: int = 7,
    seed: int = 1,
    partitions: int | None = None,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> Clustering:
    """Fit seeded K-Means on positions and label every building with its nearest centre.

    Fitting runs on the executors; only the k centres pass through the driver.
    """
    if partitions is None:
        partitions = fit_partitions(buildings.count())
    layout = _fit_layout(buildings, partitions).persist()
    model = _fit(layout, k, seed, max_iter, tol)
    layout.unpersist()
    return Clustering(model, _label(model, _with_vector(buildings)))


def _fit(layout: DataFrame, k: int, seed: int, max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> KMeansModel:
    """Fit until the centres stand still; a fit that runs out of iterations gets twice as many."""
    while True:
        km = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="prediction", maxIter=max_iter, tol=tol)
        model = km.fit(layout)
        if model.summary.numIter < max_iter:
            return model
        max_iter *= 2


def _label(model: KMeansModel, layout: DataFrame) -> DataFrame:
    return model.transform(layout).drop("_vec").withColumn("prediction", F.col("prediction").cast("int"))


def cluster_summary(assigned: DataFrame, label: str = "prediction") -> DataFrame:
    """Centre (mean position of the members) and size of each label."""
    return assigned.groupBy(F.col(label).alias("cluster")).agg(
        F.avg(LAT).alias("center_latitude"),
        F.avg(LON).alias("center_longitude"),
        F.count(F.lit(1)).alias("size"),
    )


def anchor_row(labelled: DataFrame, anchor: str) -> DataFrame:
    """The anchor building's row; raises when the anchor is not among the buildings."""
    row = labelled.where(F.col("building_id") == F.lit(anchor)).limit(1)
    if row.count() == 0:
        raise ValueError(f"anchor building {anchor!r} is not among the usable buildings")
    return row


def anchor_position(buildings: DataFrame, anchor: str) -> tuple[float, float]:
    """The anchor's (latitude, longitude): two scalars, fetched with a pushed-down filter."""
    row = anchor_row(buildings, anchor).select(LAT, LON).first()
    return float(row[LAT]), float(row[LON])


def distances_to_anchor(
    buildings: DataFrame, anchor: str, formula: str = SMALL_ANGLE
) -> DataFrame:
    """Every building with ``distance_km`` to the anchor. The anchor's position enters
    the plan as two literals, so the buildings are never shuffled or joined."""
    alat, alon = anchor_position(buildings, anchor)
    return buildings.withColumn(
        "distance_km", distance_km(alat, alon, F.col(LAT), F.col(LON), formula=formula)
    )


def cluster_of_anchor(labelled: DataFrame, anchor: str, label: str = "prediction") -> DataFrame:
    """Every building that carries the anchor building's label."""
    return filter_by_scalar(labelled, anchor_row(labelled, anchor), [label])


def cluster_radius(labelled: DataFrame, label: str = "prediction", formula: str = SMALL_ANGLE) -> DataFrame:
    """Per label: centre (mean position), member count and the largest member-to-centre
    distance in kilometres.

    Centres are aggregated first (map-side partial averages) and joined back to the
    members on the label. Spark broadcasts the centres when they turn out small and splits
    skewed labels otherwise, so a label with a third of all buildings stays spread out.
    """
    centres = cluster_summary(labelled, label).withColumnRenamed("size", "members")
    joined = labelled.join(centres.withColumnRenamed("cluster", label), label)
    to_centre = distance_km(
        F.col("center_latitude"), F.col("center_longitude"), F.col(LAT), F.col(LON), formula=formula
    )
    return joined.groupBy(F.col(label).alias("cluster"), "center_latitude", "center_longitude", "members").agg(
        F.max(to_centre).alias("max_distance_km")
    )


def cluster_share(cluster: DataFrame, postal_code: str) -> DataFrame:
    """Members of a cluster, those with ``postal_code`` (exact text), and their share in
    percent rounded half up to 2 decimals."""
    return cluster.agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("postal_code") == F.lit(postal_code)).alias("in_postal"),
    ).withColumn("share_percent", ratio_half_up(F.col("in_postal") * 100, F.col("members")))


@dataclass
class Drilldown:
    """Final kept buildings and one trace row per round."""

    kept: DataFrame
    trace: list[tuple[int, int, int, int, float]]


TRACE_SCHEMA = "iteration int, k int, rows_in bigint, rows_out bigint, max_km double"


def drilldown(
    buildings: DataFrame,
    anchor: str,
    start_k: int = 7,
    max_km: float = 3.0,
    seed: int = 1,
    max_rounds: int | None = None,
    formula: str = SMALL_ANGLE,
) -> Drilldown:
    """Re-cluster the anchor's cluster with k = start_k, start_k - 1, ..., 2, 2, ... until
    every kept building lies within ``max_km`` of its centre.

    Each round lays the kept buildings out for fitting once (cached for the round), fits
    on the executors, labels the anchor from its position and the k centres on the
    driver, keeps the anchor's cluster with a filter on that label, and measures size and
    radius in one aggregate; only the k centres and that one row reach the driver. The
    kept set is checkpointed to the shared folder every round, so the plan does not
    deepen and a lost executor never replays earlier rounds. Each round's cached layout is
    released when the round ends; with ``spark.cleaner.referenceTracking.cleanCheckpoints``
    set, Spark also deletes the earlier rounds' checkpoint files once nothing refers to them.
    """
    shared_dir(buildings.sparkSession)  # makes sure a checkpoint folder is configured
    current = buildings.select(*BUILDING_COLUMNS).checkpoint(eager=True)
    rows_in = current.count()
    anchor_point = Vectors.dense(anchor_position(current, anchor))
    trace: list[tuple[int, int, int, int, float]] = []
    k = start_k
    for iteration in count(1):
        if max_rounds is not None and iteration > max_rounds:
            raise RuntimeError(f"drill-down did not reach {max_km} km within {max_rounds} rounds")
        layout = _fit_layout(current, fit_partitions(rows_in)).persist()
        model = _fit(layout, k, seed)
        label = int(model.predict(anchor_point))
        centre = model.clusterCenters()[label]
        kept = _label(model, layout).where(F.col("prediction") == F.lit(label)).select(*BUILDING_COLUMNS)
        kept = kept.checkpoint(eager=True)
        layout.unpersist()
        stats = kept.agg(
            F.count(F.lit(1)).alias("n"),
            F.max(distance_km(float(centre[0]), float(centre[1]), F.col(LAT), F.col(LON), formula=formula)).alias("r"),
        ).first()
        rows_out, radius = int(stats["n"]), float(stats["r"])
        trace.append((iteration, k, rows_in, rows_out, radius))
        log.info("drill-down round %d: k=%d rows %d -> %d, radius %.3f km", iteration, k, rows_in, rows_out, radius)
        current = kept
        if radius <= max_km:
            break
        if rows_out == rows_in and k == 2 and len(trace) > 1 and trace[-2][3] == rows_out:
            raise RuntimeError("drill-down made no progress at k = 2; the positions cannot be split further")
        rows_in = rows_out
        k = max(k - 1, 2)
    return Drilldown(current, trace)
