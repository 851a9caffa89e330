"""The nearest other buildings of every building, in crowded towns and empty countryside alike.

The search widens in rounds. In each, every position that is still searching looks into the
cubes of space around it, wide enough for all buildings within the round's distance. It is
done once it has enough of them, so a town is searched over metres and a lone farm over
kilometres, and only what is left goes on to the next, wider round.

Buildings at one position are all equally far from anywhere, so a position is searched once
for all of its buildings, and only its first few ids can ever be an answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.functions.geo import EARTH_RADIUS_KM, distance_km, space_km
from nordlys.operators.relational import join_lookup
from nordlys.sources.buildings import LAT, LON
from nordlys.sources.tables import fresh_dir, read_back, write_table

_AXES = ["x", "y", "z"]
# The first round's distance is made smaller until a building's cube holds on average no more
# than this many times the wanted buildings, and no cube a hundred times as many. The work
# and memory of a search then depend on the number of buildings, not on how close they stand.
MOST_IN_CUBE = 4
FIRST_KM, LEAST_KM = 0.05, 1e-4
# Searching positions that may go to all tasks; and so few that rounds can widen faster.
_SENT, _FEW = 20_000, 1_000
# Rings counted in one round, over all places, and those of one place at most.
_ALL_RINGS, _RINGS = 512_000, 512
# Rows of a search that one task takes, so that its memory does not grow with the table.
_TASK_ROWS = 250_000


def _tasks(rows: int) -> int:
    return -(-rows // _TASK_ROWS) or 1


def _cube(size: float, shift: float | Column = 0.0) -> list[Column]:
    return [F.floor((F.col(a) + shift) / size).alias(f"cube_{a}") for a in _AXES]


def _first_reach(points: DataFrame, wanted: int) -> float:
    reach = FIRST_KM
    while reach > LEAST_KM:
        cubes = points.groupBy(*_cube(2 * reach)).count()
        most, usual = cubes.agg(F.max("count"), F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()
        if (usual or 0) <= MOST_IN_CUBE * wanted and (most or 0) <= 100 * MOST_IN_CUBE * wanted:
            break
        reach /= 2
    return reach


def _inner_rings(near: DataFrame, wanted: int, reach: float, rings_each: int = _RINGS) -> DataFrame:
    """The rows of ``near`` in the innermost rings around each place that hold enough of them.

    A lone place may have a whole distant town within reach; counting it by rings of distance
    leaves only a thin slice of it to be sorted."""
    near = near.withColumn("ring", F.floor(F.col("km") * (rings_each / reach)))
    rings = near.groupBy("place", "ring").agg(F.count("*").alias("held"))
    inside = F.sum("held").over(Window.partitionBy("place").orderBy("ring")) - F.col("held")
    needed = rings.withColumn("inside", inside).where(F.col("inside") < wanted).select("place", "ring")
    return near.join(F.broadcast(needed), ["place", "ring"]).drop("ring")


def nearest_buildings(buildings: DataFrame, others: DataFrame, k: int = 5) -> DataFrame:
    """building_id, position (from 1), neighbour_id and distance_km of the ``k`` nearest rows
    of ``others`` for each row of ``buildings``, without the building itself.

    Both have a building_id, unique in each, and a position. Distances are rounded to 6
    decimals; equal ones are ordered by id. There are fewer than ``k`` rows only where fewer
    other buildings exist. Positions must lie less than 130 degrees apart.
    """
    folder = fresh_dir(buildings.sparkSession, "neighbours")

    def save(df: DataFrame) -> DataFrame:
        return read_back(df, write_table(df, folder))

    def place(df: DataFrame) -> DataFrame:
        spot = F.concat_ws(" ", LAT, LON).alias("place")
        return df.select("building_id", spot, F.col(LAT).alias("lat"), F.col(LON).alias("lon")).withColumns(dict(zip(_AXES, space_km("lat", "lon"))))

    # One more than asked for, as a building finds itself.
    wanted = k + 1
    first = Window.partitionBy("place").orderBy("building_id")
    found_ids = place(others).withColumn("n", F.row_number().over(first)).where(F.col("n") <= wanted)
    points = save(found_ids.select(F.col("building_id").alias("neighbour_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *_AXES))
    placed = save(place(buildings))
    searching = save(placed.drop("building_id").distinct())

    reach, left, known = _first_reach(points, wanted), searching.count(), points.count()
    cube = [f"cube_{a}" for a in _AXES]
    answers = None
    while left:
        last = reach > 2 * EARTH_RADIUS_KM
        # Two cubes along each axis hold everything within reach.
        looks = searching
        for a in _AXES:
            low = F.floor((F.col(a) - reach) / (2 * reach))
            looks = looks.withColumn(f"cube_{a}", F.explode(F.array(low, low + 1)))
        looks = looks.drop(*_AXES)
        there, few = points.select("neighbour_id", "to_lat", "to_lon", *_cube(2 * reach)), left <= _SENT
        tasks = _tasks(known + 8 * left)
        near = there.join(F.broadcast(looks), cube) if few else there.repartition(tasks, *cube).join(looks.repartition(tasks, *cube), cube)
        near = near.select("place", "neighbour_id", F.round(distance_km("lat", "lon", "to_lat", "to_lon"), 6).alias("km"), *cube)
        if not last:
            near = near.where(F.col("km") <= reach - 1e-6)
        if few:
            near = _inner_rings(near.drop(*cube), wanted, reach, min(_RINGS, _ALL_RINGS // left))
        else:
            # The nearest of each cube first, so that few rows travel to their place.
            in_cube = Window.partitionBy("place", *cube).orderBy("km", "neighbour_id")
            near = near.withColumn("n", F.row_number().over(in_cube)).where(F.col("n") <= wanted).drop("n", *cube).repartition(tasks, "place")
        order = Window.partitionBy("place").orderBy("km", "neighbour_id")
        best = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= wanted)
        lists = best.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("km", "neighbour_id"))).alias("near"))
        done = save(lists if last else lists.where(F.size("near") == wanted))
        answers = done if answers is None else answers.unionByName(done)
        if last:
            break
        searching = save(searching.join(done.select("place"), "place", "left_anti"))
        left = searching.count()
        reach *= 2 if left > _FEW else 16
    if answers is None:
        answers = searching.select("place", F.array(F.struct(F.lit(0.0).alias("km"), F.lit("").alias("neighbour_id"))).alias("near"))
    others_near = F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("building_id")), 1, k)
    each = join_lookup(placed.select("building_id", "place"), answers, "place").select("building_id", F.posexplode(others_near).alias("position", "one"))
    return each.select("building_id", (F.col("position") + 1).alias("position"), F.col("one.neighbour_id").alias("neighbour_id"), F.col("one.km").alias("distance_km"))


def unlikely_postal_codes(buildings: DataFrame, k: int = 5) -> DataFrame:
    """Buildings whose postal code is missing or that of none of their witnesses: building_id,
    postal_code, suggested_code and agreeing.

    Witnesses are the ``k`` nearest other buildings that have a postal code. The suggested
    code is the one most of them have, and ``agreeing`` their number; of equally frequent
    codes the one with the nearest witness wins. Without witnesses it is null and 0.
    """
    folder = fresh_dir(buildings.sparkSession, "postal-codes")
    coded = buildings.where("postal_code IS NOT NULL")
    witnesses = nearest_buildings(buildings, coded, k).select("building_id", "position", "neighbour_id")
    witnesses = read_back(witnesses, write_table(witnesses, folder))
    codes = coded.select(F.col("building_id").alias("neighbour_id"), F.col("postal_code").alias("code"))
    voting = join_lookup(witnesses, codes, "neighbour_id").repartition(_tasks(witnesses.count()), "building_id")
    votes = voting.groupBy("building_id", "code").agg(F.count("*").alias("votes"), F.min("position").alias("nearest"))
    result = votes.groupBy("building_id").agg(
        F.min(F.struct((-F.col("votes")).alias("less"), "nearest", "code")).alias("best"), F.collect_list("code").alias("codes")
    )
    unlike = F.col("postal_code").isNull() | F.col("codes").isNull() | ~F.array_contains("codes", F.col("postal_code"))
    return buildings.join(result, "building_id", "left").where(unlike).select(
        "building_id", "postal_code", F.col("best.code").alias("suggested_code"), F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("agreeing")
    )
