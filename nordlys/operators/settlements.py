"""Settlements: buildings linked by chains of neighbours at most a given distance apart.

Buildings are dealt to cubes in space that are so small that two buildings in one cube are
always neighbours. What remains is to tell which nearby cubes hold a pair of neighbours:

* boxes drawn around the buildings of two cubes may already prove that all pairs are close
  enough, or none;
* two cubes with few buildings are compared building by building;
* crowded cubes are cut into smaller ones, whose boxes prove more, and only undecided pairs
  of those are looked at again.

So no two groups of buildings are ever compared in full, however many stand in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordlys.functions.geo import EARTH_RADIUS_KM, distance_km, space_km
from nordlys.operators.graph import connected_components
from nordlys.operators.relational import join_lookup
from nordlys.sources.buildings import LAT, LON
from nordlys.sources.tables import fresh_dir, read_back, write_table

# Two groups of positions are compared one by one up to this many pairs.
MOST_PAIRS = 4_096
_AXES = ["x", "y", "z"]
_CUTS = 4


def _cube(side: float, names: list[str] = _AXES) -> Column:
    """The cube of the given side that holds a point."""
    return F.struct(*[F.floor(F.col(c) / side).alias(a) for a, c in zip(_AXES, names)])


def _boxes(positions: DataFrame, *by: Column | str) -> DataFrame:
    """Number of positions of each group and the box around them."""
    edges = [f(a).alias(f"{f.__name__}_{a}") for a in _AXES for f in (F.min, F.max)]
    return positions.groupBy(*by).agg(F.count("*").alias("n"), *edges)


def _named(boxes: DataFrame, end: str) -> DataFrame:
    return boxes.select(*[F.col(c).alias(f"{c}_{end}") for c in boxes.columns])


def _apart(pick: str) -> Column:
    """The smallest (``least``) or largest (``most``) distance between points of two boxes."""
    total = F.lit(0.0)
    for a in _AXES:
        one, other = F.col(f"max_{a}_b") - F.col(f"min_{a}_a"), F.col(f"max_{a}_a") - F.col(f"min_{a}_b")
        side = F.greatest(one, other) if pick == "most" else F.greatest(F.lit(0.0), -one, -other)
        total = total + side * side
    return F.sqrt(total)


def settlements(buildings: DataFrame, max_gap_km: float = 0.2, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """building_id, settlement_id (its smallest building_id) and buildings (its size).

    ``buildings`` has one row for each building, with a position. Two buildings are neighbours
    when their distance is at most ``max_gap_km``, and a settlement is everything that chains
    of neighbours link. A building without neighbours is a settlement of its own.
    """
    folder = fresh_dir(buildings.sparkSession, "settlements")

    def save(df: DataFrame) -> DataFrame:
        return read_back(df, write_table(df, folder))

    # Rounding, and the straight line being shorter than the way over the ground.
    slack = 1e-9 + (max_gap_km / EARTH_RADIUS_KM) ** 2
    side = max_gap_km * (1 - slack) / math.sqrt(3) * 0.999
    placed = buildings.select("building_id", F.col(LAT).alias("lat"), F.col(LON).alias("lon"))
    placed = save(placed.withColumns(dict(zip(_AXES, space_km("lat", "lon")))).withColumn("cube", _cube(side)))
    names = save(placed.groupBy("cube").agg(F.min("building_id").alias("name"), F.count("*").alias("size")))
    positions = save(placed.select("cube", "lat", "lon", *_AXES).distinct())

    # Nearby cubes meet in blocks: each cube is in the block of its box's corner, and looks
    # into all blocks that its box reaches when grown by the gap.
    boxes = save(_boxes(positions, "cube"))
    block, reach = 2 * (max_gap_km + side), max_gap_km * (1 + slack)
    home = _named(boxes, "b").withColumn("block", _cube(block, [f"min_{a}_b" for a in _AXES]))
    looks = _named(boxes, "a")
    for a in _AXES:
        low, high = F.col(f"min_{a}_a") - reach - side, F.col(f"max_{a}_a") + reach
        looks = looks.withColumn(a, F.explode(F.sequence(F.floor(low / block), F.floor(high / block))))
    pairs = looks.withColumn("block", F.struct(*_AXES)).join(home, "block").where("cube_a < cube_b").drop("block", *_AXES)

    links, edge = [], side
    while True:
        pairs = save(pairs.where(_apart("least") <= reach))
        close = _apart("most") <= max_gap_km * (1 - slack)
        links.append(pairs.where(close).select("cube_a", "cube_b"))
        few = F.col("n_a") * F.col("n_b") <= most_pairs
        links.append(save(_compared(pairs.where(~close & few), positions, edge, max_gap_km)))
        linked = links[-2].unionByName(links[-1]).distinct()
        crowded = save(pairs.where(~close & ~few).join(linked, ["cube_a", "cube_b"], "left_anti"))
        if crowded.isEmpty():
            break
        part, edge = edge, edge / _CUTS
        inside = save(_boxes(positions, "cube", _cube(part).alias("part"), _cube(edge).alias("piece")))
        pairs = crowded.select("cube_a", "cube_b", *[_part_of(end, part) for end in "ab"])
        for end in "ab":
            pairs = pairs.join(_named(inside, end), [f"cube_{end}", f"part_{end}"])
        pairs = pairs.drop("part_a", "part_b", "piece_a", "piece_b")

    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    a, b = (names.select(F.col("cube").alias(f"cube_{end}"), F.col("name").alias(end)) for end in "ab")
    between = found.distinct().join(a, "cube_a").join(b, "cube_b").select("a", "b")
    alone = names.select(F.col("name").alias("a"), F.col("name").alias("b"))
    groups = connected_components(between.unionByName(alone)).withColumnRenamed("vertex", "name")
    cubes = save(names.join(groups, "name").select("cube", F.col("component").alias("settlement_id"), "size"))
    sizes = cubes.groupBy("settlement_id").agg(F.sum("size").alias("buildings"))
    whole = save(join_lookup(cubes, sizes, "settlement_id").select("cube", "settlement_id", "buildings"))
    return join_lookup(placed, whole, "cube").select("building_id", "settlement_id", "buildings")


def _part_of(end: str, side: float) -> Column:
    """The cube of the given side that a box lies in."""
    return F.struct(*[F.floor(F.col(f"min_{a}_{end}") / side).alias(a) for a in _AXES]).alias(f"part_{end}")


def _compared(pairs: DataFrame, positions: DataFrame, side: float, max_gap_km: float) -> DataFrame:
    """Those of the pairs of boxes that hold two neighbouring positions."""
    pairs = pairs.select("cube_a", "cube_b", *[_part_of(end, side) for end in "ab"])
    for end in "ab":
        own = positions.select(F.col("cube").alias(f"cube_{end}"), _cube(side).alias(f"part_{end}"), *[F.col(c).alias(f"{c}_{end}") for c in ("lat", "lon")])
        pairs = pairs.join(own, [f"cube_{end}", f"part_{end}"])
    return pairs.where(distance_km("lat_a", "lon_a", "lat_b", "lon_b") <= max_gap_km).select("cube_a", "cube_b").distinct()
