"""Settlements against comparing all buildings with each other."""

from __future__ import annotations

import random

import numpy as np
import pytest

from nordlys.operators.graph import connected_components
from nordlys.operators.relational import join_lookup
from nordlys.operators.settlements import settlements
from nordlys.plans.places import building_settlements
from nordlys.sources.buildings import read_buildings_from, split_usable_buildings

SCHEMA = "building_id string, latitude_wgs84 double, longitude_wgs84 double"


def distances(rows: list[tuple[str, float, float]]) -> np.ndarray:
    lat, lon = np.radians([r[1] for r in rows]), np.radians([r[2] for r in rows])
    a = np.sin((lat[:, None] - lat) ** 2 / 4) + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) ** 2 / 4)
    a = np.clip(a, 0, 1)
    return 2 * 6378.1 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def expected_settlements(rows: list[tuple[str, float, float]], gap: float) -> list[tuple]:
    near, group = distances(rows) <= gap, np.full(len(rows), -1)
    for first in range(len(rows)):
        if group[first] < 0:
            group[first], todo = first, [first]
            while todo:
                new = np.flatnonzero(near[todo.pop()] & (group < 0))
                group[new] = first
                todo += new.tolist()
    ids = np.array([r[0] for r in rows])
    names = {g: (min(ids[group == g].tolist()), int((group == g).sum())) for g in set(group.tolist())}
    return sorted((i, *names[g]) for i, g in zip(ids.tolist(), group.tolist()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_settlements_of_a_table_equal_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    usable = split_usable_buildings(read_buildings_from(spark, tables))[0].drop("postal_code")
    got = sorted(map(tuple, building_settlements(spark, tables).collect()))
    assert got == expected_settlements([tuple(r) for r in usable.collect()], 0.2)


@pytest.mark.parametrize("gap, most_pairs", [(0.05, 4_096), (0.2, 4), (400.0, 50)])
def test_crowds_and_chains_equal_brute_force(spark, gap, most_pairs):
    draw = random.Random(7)
    # Made-up buildings: two crowds a gap apart, a chain across many cubes, and far-off ones.
    degree = gap / 111.32
    rows = [(60 + draw.random() * degree / 9, 25 + draw.random() * degree / 4) for _ in range(150)]
    rows += [(60 + degree * 1.06 + draw.random() * degree / 9, 25 + draw.random() * degree / 4) for _ in range(150)]
    rows += [(60 - i * degree * 0.99, 25.0) for i in range(40)] + [(25.0, 60.0), (25.0, 60.0), (-33.9, 18.4)]
    named = [(f"{i * 7919 % 1000:04}", *r) for i, r in enumerate(rows)]
    got = settlements(spark.createDataFrame(named, SCHEMA), gap, most_pairs)
    assert sorted(map(tuple, got.collect())) == expected_settlements(named, gap)


def test_no_buildings_make_no_settlements(spark):
    assert settlements(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 560)] + [(900, 900), (3, 2), (2, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(201)} | {i: 500 for i in range(500, 560)} | {900: 900}


def test_frequent_values_join_like_others(spark):
    rows = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), ("c", 2), (None, 3)], "k string, v int")
    lookup = spark.createDataFrame([("a", 10), ("b", 20), ("d", 30)], "k string, w int")
    assert sorted(map(tuple, join_lookup(rows, lookup, "k", 10).collect())) == sorted([("a", i, 10) for i in range(50)] + [("b", 1, 20)])
