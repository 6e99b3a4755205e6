"""Nearest places on the globe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.tables import materialize

EARTH_RADIUS_M = 6_371_000
# Cells are cubes around the globe.  Each level cuts their sides in four; at the
# last one they are some 50 metres wide.
LEVELS, BITS = 9, 2
_WIDTH = 2.000001  # of the one cube that holds the whole globe of radius 1
# Levels that have at most 4,096 cells, whatever the data; each task gets them all.
FEW_CELLS = 2
# Places a metre farther away than the nearest can round to the same distance.
_SLACK = 1.5 / EARTH_RADIUS_M
_PLACE = ("latitude", "longitude")
_AXES = ("x", "y", "z")


def _on_sphere() -> dict[str, Column]:
    """The point of a latitude and longitude on a globe of radius 1."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}


def _cell(level: int) -> Column:
    """The cube that holds a point: its place on each axis, 20 bits each."""
    steps = (F.floor((F.col(axis) + 1) * (2 ** (BITS * level) / _WIDTH)) for axis in _AXES)
    return reduce(lambda key, step: F.shiftleft(key, 20).bitwiseOR(step), steps)


def _distance(pairs) -> Column:
    return F.sqrt(reduce(Column.__add__, ((a - b) * (a - b) for a, b in pairs)))


def _to_cell(level: int) -> Column:
    """The straight distance from a point to the nearest point of ``cell``."""
    side = _WIDTH / 2 ** (BITS * level)

    def outside(axis: str, shift: int) -> Column:
        low = F.shiftright("cell", shift).bitwiseAND(F.lit(2**20 - 1)) * side - 1
        return F.greatest(low - F.col(axis), F.col(axis) - low - side, F.lit(0.0))

    return _distance((outside(axis, shift), F.lit(0.0)) for axis, shift in zip(_AXES, (40, 20, 0)))


def metres_between(lat_a, lon_a, lat_b, lon_b) -> Column:
    """The great-circle distance of two places in metres."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    up, across = F.sin((lat_b - lat_a) / 2), F.sin((lon_b - lon_a) / 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(up * up + F.cos(lat_a) * F.cos(lat_b) * across * across)))


def nearest_places(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For every distinct ``latitude`` and ``longitude`` of ``wanted``: the ``place``
    of the nearest row of ``known``, and ``distance_m`` in whole metres.

    ``place`` is any column of ``known`` that can be compared; among equal
    distances the smallest wins.  The search goes down through ever smaller cells.
    In each it knows one place, and drops the cells that lie farther away than the
    nearest known place.  So distant towns cost a few cells, not all their places,
    and no greatest distance is needed.  Rows at one point are searched for, and found, once.
    """
    places = known.groupBy(*_PLACE).agg(F.min("place").alias("place")).withColumns(_on_sphere())
    places = materialize(places.withColumn("cell", _cell(LEVELS)))
    each_level = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), _cell(level).alias("cell")) for level in range(1, LEVELS + 1))))
    cells = places.select(F.struct(*_AXES).alias("member"), each_level.alias("at"))
    cells = materialize(cells.groupBy("at.level", "at.cell").agg(F.min("member").alias("member")))

    own = Window.partitionBy(*_PLACE)
    front = wanted.select(*_PLACE).distinct().withColumns(_on_sphere()).withColumn("parent", _cell(0))
    for level in range(1, LEVELS + 1):
        parent = reduce(
            lambda key, shift: F.shiftleft(key, 20).bitwiseOR(F.shiftright("cell", shift + BITS).bitwiseAND(F.lit(2 ** (20 - BITS) - 1))),
            (40, 20, 0),
            F.lit(0).cast("long"),
        )
        inside = cells.where(F.col("level") == level).select("cell", "member", parent.alias("parent"))
        inside = F.broadcast(inside) if level <= FEW_CELLS else inside
        seen = front.join(inside, "parent").withColumn("known_m", _distance((F.col(a), F.col(f"member.{a}")) for a in _AXES))
        near = seen.withColumn("known_m", F.min("known_m").over(own)).where(_to_cell(level) <= F.col("known_m") + _SLACK)
        front = near.select(*_PLACE, *_AXES, F.col("cell").alias("parent"))
    found = front.select(*_PLACE, F.col("parent").alias("cell")).join(
        places.select("cell", "place", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon")), "cell"
    )
    metres = F.round(metres_between("latitude", "longitude", "to_lat", "to_lon")).cast("long")
    best = found.groupBy(*_PLACE).agg(F.min(F.struct(metres.alias("distance_m"), "place")).alias("best"))
    return best.select(*_PLACE, "best.place", "best.distance_m")
