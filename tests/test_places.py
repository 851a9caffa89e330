"""Building jobs: reference SQL where the answer is fixed, brute-force laws for K-Means."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import assert_same, duck

from nordlys.functions.geo import HAVERSINE, distance_km
from nordlys.operators import clustering as C
from nordlys.plans import places as P

CASES = [
    (P.buildings_load, P.USABLE_BUILDINGS_SQL),
    (P.building_features, P.BUILDING_FEATURES_SQL),
    (P.building_distance_to_anchor, P.BUILDING_DISTANCE_TO_ANCHOR_SQL),
    (P.buildings_near_anchor, P.BUILDINGS_NEAR_ANCHOR_SQL),
    (P.cluster_of_anchor, P.CLUSTER_OF_ANCHOR_SQL),
    (P.cluster_radius, P.CLUSTER_RADIUS_SQL),
    (P.cluster_share, P.CLUSTER_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize(
    "a,b,small_angle,haversine",
    [
        ((61.45, 23.85), (61.47, 23.88), 2.739076, 2.739076),
        ((61.0, 23.0), (61.7, 23.5), 82.366034, 82.365548),
        ((0.0, 0.0), (0.0, 90.0), 11023.814697, 10018.696052),
    ],
)
def test_distance_formulas(spark, a, b, small_angle, haversine):
    row = spark.range(1).select(
        distance_km(a[0], a[1], b[0], b[1]).alias("s"),
        distance_km(a[0], a[1], b[0], b[1], formula=HAVERSINE).alias("h"),
    ).first()
    assert math.isclose(row["s"], small_angle, abs_tol=1e-5)
    assert math.isclose(row["h"], haversine, abs_tol=1e-5)


def test_unknown_anchor_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        P.building_distance_to_anchor(spark, sf0001, anchor="no-such-building")


def _points(df):
    return [(r["latitude_wgs84"], r["longitude_wgs84"], r["prediction"]) for r in df.collect()]


def test_kmeans_assign_is_a_converged_partition(spark, sf001):
    assigned = P.kmeans_assign(spark, sf001)
    pts = _points(assigned)
    usable = duck(sf001, f"SELECT count(*) FROM ({P.USABLE_BUILDINGS_SQL})")[0][0]
    assert len(pts) == usable
    xy = np.array([(p[0], p[1]) for p in pts])
    lab = np.array([p[2] for p in pts])
    labels = sorted(set(lab.tolist()))
    assert len(labels) <= 7
    means = {c: xy[lab == c].mean(axis=0) for c in labels}
    for c in labels:
        members = xy[lab == c]
        own = ((members - means[c]) ** 2).sum(axis=1)
        for o in labels:
            if o != c:
                other = ((members - means[o]) ** 2).sum(axis=1)
                assert np.all(np.sqrt(own) <= np.sqrt(other) + 1e-4)
    # identical positions share a label
    seen = {}
    for x, y, c in pts:
        assert seen.setdefault((x, y), c) == c


def test_kmeans_summary_means_and_sizes(spark, sf001):
    summary = {r["cluster"]: r for r in P.kmeans_summary(spark, sf001).collect()}
    pts = _points(P.kmeans_assign(spark, sf001))
    assert sum(r["size"] for r in summary.values()) == len(pts)
    for c, r in summary.items():
        members = np.array([(x, y) for x, y, lab in pts if lab == c])
        assert r["size"] == len(members) > 0
        assert abs(members[:, 0].mean() - r["center_latitude"]) < 1e-4
        assert abs(members[:, 1].mean() - r["center_longitude"]) < 1e-4


def test_drilldown_laws(spark, sf001):
    result = C.drilldown(P._usable(spark, sf001), P.ANCHOR)
    trace = result.trace
    kept = result.kept.collect()
    ids = {r["building_id"] for r in kept}
    assert P.ANCHOR in ids
    usable = duck(sf001, f"SELECT count(*) FROM ({P.USABLE_BUILDINGS_SQL})")[0][0]
    assert trace[0][2] == usable
    for prev, cur in zip(trace, trace[1:]):
        assert cur[2] == prev[3]
    expected_k = [max(7 - i, 2) for i in range(len(trace))]
    assert [t[1] for t in trace] == expected_k
    assert all(t[3] <= t[2] for t in trace)
    assert trace[-1][4] <= 3.0 and all(t[4] > 3.0 for t in trace[:-1])
    assert len(kept) == trace[-1][3]
    lat = np.mean([r["latitude_wgs84"] for r in kept])
    lon = np.mean([r["longitude_wgs84"] for r in kept])
    far = spark.createDataFrame([(r["latitude_wgs84"], r["longitude_wgs84"]) for r in kept], "a double, b double")
    worst = far.select(distance_km(float(lat), float(lon), "a", "b").alias("d")).agg({"d": "max"}).first()[0]
    assert worst <= 3.0 + 1e-3


def test_drilldown_report(spark, sf0001):
    report = P.building_drilldown_report(spark, sf0001).first()
    assert 1 <= report["in_postal"] <= report["members"]
    assert report["rounds"] >= 1


def test_buildings_without_position_go_to_quarantine(spark, odd):
    import os
    import tempfile

    from nordlys.sources.tables import read_table

    out = os.path.join(tempfile.mkdtemp(prefix="nordlys-quarantine-"), "q")
    usable = P.buildings_load(spark, odd, out_dir=out)
    quarantine = read_table(spark, out)
    missing = duck(odd, "SELECT count(*) FROM buildings WHERE latitude_wgs84 IS NULL OR longitude_wgs84 IS NULL")[0][0]
    assert quarantine.count() == missing
    assert quarantine.where("reason IS NULL").count() == 0
    assert usable.count() == usable.select("building_id").distinct().count()
