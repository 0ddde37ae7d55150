"""The nearest place of every kind to each point, anywhere on the globe.

Points are put on the unit sphere, where straight distance orders them as distance over ground does and
neither the poles nor the date line are special. The cube around the sphere is divided into cells, and each
cell into 64 smaller ones, LEVELS times. Of each occupied cell one place is known, so the nearest
place is no farther than that one; cells that begin beyond it are given up, and the others are looked
at more closely. Only the places of the last few cells are compared themselves.

So each point meets a handful of cells at each level, however many places there are and however far
they lie, and no pair of distant points is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.session import materialized

EARTH_RADIUS_KM = 6371.0088
#: The smallest cells are about 800 m wide.
LEVELS = 7
_SIDE = 4**LEVELS
#: Rounding errors of distances on the unit sphere are far below this.
SLACK = 1e-12


def on_globe(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Rows with a latitude from -90 to 90 and a longitude from -180 to 180, with their unit vector (x, y, z)."""
    kept = df.where(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180))
    phi, theta = F.radians(lat), F.radians(lng)
    return kept.withColumns({"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)})


def _index(c: Column, level: int) -> Column:
    """Which cell of a level a coordinate falls into, along its axis."""
    finest = F.least(F.floor((c + 1) / 2 * _SIDE), F.lit(_SIDE - 1)).cast("long")
    return F.shiftright(finest, 2 * (LEVELS - level))


def _cell(level: int) -> Column:
    i, j, k = (_index(F.col(c), level) for c in "xyz")
    return (i * _SIDE + j) * _SIDE + k


def _apart(a: tuple[Column, ...], b: tuple[Column, ...]) -> Column:
    return F.sqrt(sum((((p - q) * (p - q)) for p, q in zip(a, b, strict=True)), F.lit(0.0)))


def _least(c: Column, low: Column, width: float) -> Column:
    """Distance from a coordinate to the interval that starts at `low`."""
    return F.greatest(low - c, c - low - width, F.lit(0.0))


def _nearer(candidates: DataFrame, key: str, kind: str, level: int) -> DataFrame:
    """The cells that can hold a place nearer than the nearest one known, from (x, y, z) and the known place `p` of each."""
    width = 2.0 / 4**level
    point, known = tuple(F.col(c) for c in "xyz"), tuple(F.col(f"p.{c}") for c in "xyz")
    gaps = [_least(c, _index(k, level) * width - 1, width) for c, k in zip(point, known, strict=True)]
    within = Window.partitionBy(key, kind)
    found = candidates.withColumn("gap", F.sqrt(sum((g * g for g in gaps), F.lit(0.0)))).withColumn("bound", F.min(_apart(point, known)).over(within))
    return found.where(F.col("gap") <= F.col("bound") + SLACK).select(key, "x", "y", "z", kind, "cell")


def nearest_of_each_kind(points: DataFrame, places: DataFrame, key: str = "istat", kind: str = "typology", place: str = "feature_id") -> DataFrame:
    """(key, kind, distance_km, place): the nearest place of every kind that exists, for each point.

    Both sides have `lat` and `lng` in degrees; rows without a position on the globe are ignored. Distance is
    along a great circle. Of equally near places the smallest is named. Without places there are no rows.
    """
    points = on_globe(points).select(key, "x", "y", "z")
    # Places at one position are one place.
    spots = materialized(on_globe(places).groupBy(kind, "x", "y", "z").agg(F.min(place).alias(place)))
    p = F.struct("x", "y", "z")

    def cells(level: int) -> DataFrame:
        known = spots.groupBy(kind, _cell(level).alias("cell"), _cell(level - 1).alias("above")).agg(F.min(p).alias("p"))
        return known.withColumnRenamed("above", "outer")

    # The first cells are at most 64 of each kind: one row holds them all.
    first = cells(1).agg(F.collect_list(F.struct(kind, "cell", "p")).alias("cells"))
    candidates = points.join(F.broadcast(first), how="left").select(key, "x", "y", "z", F.inline("cells"))
    for level in range(1, LEVELS):
        kept = _nearer(candidates, key, kind, level).withColumnRenamed("cell", "outer")
        candidates = kept.join(cells(level + 1), [kind, "outer"]).drop("outer")
    last = _nearer(candidates, key, kind, LEVELS)
    there = spots.select(kind, _cell(LEVELS).alias("cell"), place, p.alias("p"))
    a, b = tuple(F.col(c) for c in "xyz"), tuple(F.col(f"p.{c}") for c in "xyz")
    # Half the angle between two unit vectors, exact for near and for opposite points.
    angle = 2 * F.atan2(_apart(a, b), _apart(a, tuple(-c for c in b)))
    nearest = last.join(there, [kind, "cell"]).groupBy(key, kind).agg(F.min(F.struct((angle * EARTH_RADIUS_KM).alias("distance_km"), place)).alias("n"))
    return nearest.select(key, kind, "n.distance_km", f"n.{place}")
