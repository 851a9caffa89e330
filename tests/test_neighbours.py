"""Nearest buildings and postal codes against comparing all buildings with each other."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_settlements import distances

from nordlys.functions.geo import space_km
from nordlys.operators import neighbours
from nordlys.operators.neighbours import nearest_buildings, unlikely_postal_codes
from nordlys.plans.places import building_neighbours, postal_code_check
from nordlys.sources.buildings import read_buildings_from, split_usable_buildings

SCHEMA = "building_id string, latitude_wgs84 double, longitude_wgs84 double, postal_code string"


def _nearest(rows: list[tuple], others: list[int], k: int) -> dict[str, list[tuple[str, float]]]:
    """The k nearest of the others for each row, by rounded distance and id."""
    far = distances(rows)
    out = {}
    for i, row in enumerate(rows):
        # Enough of the nearest to hold all that share the k-th rounded distance.
        some = [j for j in others if j != i]
        limit = np.partition(far[i, some], min(k, len(some)) - 1)[min(k, len(some)) - 1] + 2e-6 if some else 0
        found = sorted((round(float(far[i, j]), 6), rows[j][0]) for j in some if far[i, j] <= limit)
        out[row[0]] = [(n, d) for d, n in found[:k]]
    return out


def _check(got, want: dict[str, list[tuple[str, float]]]) -> None:
    lists: dict[str, list] = {i: [] for i in want}
    for r in sorted(got, key=lambda r: (r.building_id, r.position)):
        lists[r.building_id].append((r.position, r.neighbour_id, r.distance_km))
    for i, near in want.items():
        assert [(p, n) for p, n, _ in lists[i]] == [(p, n) for p, (n, _) in enumerate(near, 1)]
        assert np.allclose([d for *_, d in lists[i]], [d for _, d in near], atol=1.1e-6)


def _codes(rows: list[tuple], k: int) -> list[tuple]:
    code, out = {r[0]: r[3] for r in rows}, []
    for i, near in _nearest(rows, [j for j, r in enumerate(rows) if r[3] is not None], k).items():
        votes = Counter(code[n] for n, _ in near)
        if code[i] is None or code[i] not in votes:
            # Counter keeps the order of first sight, so max takes the code with the nearest witness.
            best = max(votes, key=votes.get) if votes else None
            out.append((i, code[i], best, votes[best] if votes else 0))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tables_equal_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    usable = split_usable_buildings(read_buildings_from(spark, tables))[0]
    rows = [tuple(r) for r in usable.select("building_id", "latitude_wgs84", "longitude_wgs84", "postal_code").collect()]
    _check(building_neighbours(spark, tables).collect(), _nearest(rows, range(len(rows)), 5))
    assert sorted(map(tuple, postal_code_check(spark, tables).collect())) == _codes(rows, 5)


def test_crowds_and_lone_buildings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_IN_CUBE", 10)
    monkeypatch.setattr(neighbours, "_SENT", 20)
    draw = random.Random(3)
    # Made-up buildings: many at one position, a crowd of metres, a line of farms, and one far away.
    rows = [(60.0, 25.0)] * 40 + [(60.001 + draw.random() / 1e4, 25.0 + draw.random() / 1e4) for _ in range(200)]
    rows += [(61 + i / 7, 25.0) for i in range(12)] + [(25.0, 60.0)]
    named = [(f"{i * 7919 % 1000:04}", *r, draw.choice(["a", "b", None])) for i, r in enumerate(rows)]
    buildings = spark.createDataFrame(named, SCHEMA)
    _check(nearest_buildings(buildings, buildings, 3).collect(), _nearest(named, range(len(named)), 3))
    assert sorted(map(tuple, unlikely_postal_codes(buildings, 3).collect())) == _codes(named, 3)


def test_crowded_buildings_are_searched_over_shorter_distances(spark):
    # Made-up grids of buildings, metres and centimetres apart.
    reach = []
    for step in (1e-4, 1e-6):
        spots = spark.range(2_500).select((60 + F.floor(F.col("id") / 50) * step).alias("lat"), (25 + F.col("id") % 50 * step).alias("lon"))
        reach.append(neighbours._first_reach(spots.withColumns(dict(zip("xyz", space_km("lat", "lon")))), 6))
    assert reach[0] > 20 * reach[1]


def test_lone_building_sorts_only_the_near_edge_of_a_town(spark):
    near = spark.range(10_000).selectExpr("'farm' AS place", "id AS neighbour_id", "3 + id / 10000 AS km")
    kept = {r.neighbour_id for r in neighbours._inner_rings(near, 6, 4.0).collect()}
    assert kept >= set(range(6)) and len(kept) < 200


def test_few_buildings_have_few_neighbours(spark):
    two = spark.createDataFrame([("a", 60.0, 25.0, "1"), ("b", 60.0, 25.1, None)], SCHEMA)
    assert sorted((r.building_id, r.position, r.neighbour_id) for r in nearest_buildings(two, two).collect()) == [("a", 1, "b"), ("b", 1, "a")]
    assert sorted(map(tuple, unlikely_postal_codes(two).collect())) == [("a", "1", None, 0), ("b", None, "1", 1)]
    assert nearest_buildings(two.limit(0), two.limit(0)).collect() == []


def test_larger_tables_are_searched_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TASK_ROWS", 1_000, raising=False)
    monkeypatch.setattr(neighbours, "_SENT", 20)
    write, tasks = neighbours.write_table, []

    def counted(df, folder):
        tasks.append(df.rdd.getNumPartitions())
        return write(df, folder)

    monkeypatch.setattr(neighbours, "write_table", counted)
    # A made-up grid of buildings.
    spots = spark.range(1_600).selectExpr("string(id) AS building_id", "60 + floor(id / 40) * 1e-4 AS latitude_wgs84", "25 + id % 40 * 1e-4 AS longitude_wgs84")
    assert nearest_buildings(spots, spots, 3).count() == 4_800
    assert max(tasks) >= 14
