"""Point-in-polygon assignment of map features to municipal areas.

Spark has no containment predicate, so the join is staged: every polygon's bounding box is listed
under the grid cells that it covers, every point under its own cell, and the two meet in an
equi-join on the cell. Only the points inside a box meet the polygon's rings, and an even-odd ray
test over each ring decides containment. Points on a ring count as inside; a point strictly inside a hole
is outside that polygon. When several areas contain a point the lowest istat wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.operators.facilities import FACILITY_TYPES

DEFAULT_CELL_DEGREES = 0.1


def _segments(ring: Column) -> Column:
    """Consecutive point pairs of a closed ring as structs (x1, y1, x2, y2)."""
    n = F.size(ring)
    return F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")),
    )


def _on_ring(ring: Column, px: Column, py: Column) -> Column:
    def on_segment(s: Column) -> Column:
        cross = (s["x2"] - s["x1"]) * (py - s["y1"]) - (s["y2"] - s["y1"]) * (px - s["x1"])
        return (
            (cross == 0)
            & (px >= F.least(s["x1"], s["x2"])) & (px <= F.greatest(s["x1"], s["x2"]))
            & (py >= F.least(s["y1"], s["y2"])) & (py <= F.greatest(s["y1"], s["y2"]))
        )

    return F.exists(_segments(ring), on_segment)


def _strictly_inside(ring: Column, px: Column, py: Column) -> Column:
    def crossing(acc: Column, s: Column) -> Column:
        straddles = (s["y1"] > py) != (s["y2"] > py)
        x_at = (s["x2"] - s["x1"]) * (py - s["y1"]) / (s["y2"] - s["y1"]) + s["x1"]
        return acc + F.when(straddles & (px < x_at), 1).otherwise(0)

    crossings = F.aggregate(_segments(ring), F.lit(0), crossing)
    return (crossings % 2 == 1) & ~_on_ring(ring, px, py)


def polygon_contains(rings: Column, px: Column, py: Column) -> Column:
    """Inside or on the outer ring (first ring) and not strictly inside any hole (later rings)."""
    outer = rings[0]
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    in_outer = _on_ring(outer, px, py) | _strictly_inside(outer, px, py)
    in_hole = F.exists(holes, lambda h: _strictly_inside(h, px, py))
    return in_outer & ~in_hole


def _boxes(polygons: DataFrame, cell: float) -> DataFrame:
    """The bounding box of each polygon under every grid cell that it covers, without its rings."""
    outer = F.col("rings")[0]
    xs, ys = F.transform(outer, lambda p: p[0]), F.transform(outer, lambda p: p[1])
    boxes = polygons.select("istat", "part", F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                            F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))
    c = F.lit(cell)
    columns = boxes.select("*", F.explode(F.sequence(F.floor(F.col("min_x") / c), F.floor(F.col("max_x") / c))).alias("cx"))
    return columns.select("*", F.explode(F.sequence(F.floor(F.col("min_y") / c), F.floor(F.col("max_y") / c))).alias("cy"))


def containing_area(points: DataFrame, areas: DataFrame, cell: float = DEFAULT_CELL_DEGREES,
                    x: str = "lng", y: str = "lat", key: str = "feature_id") -> DataFrame:
    """(key, istat) for every point inside some area; the lowest istat when several contain it."""
    c = F.lit(cell)
    pts = points.select(
        key, F.col(x).alias("px"), F.col(y).alias("py"),
        F.floor(F.col(x) / c).alias("cx"), F.floor(F.col(y) / c).alias("cy"),
    )
    polygons = areas.select("istat", F.posexplode("polygons").alias("part", "rings"))
    in_box = "px between min_x and max_x and py between min_y and max_y"
    near = pts.join(_boxes(polygons, cell), ["cx", "cy"]).where(in_box).select(key, "px", "py", "istat", "part")
    hits = near.join(polygons, ["istat", "part"]).where(polygon_contains(F.col("rings"), F.col("px"), F.col("py")))
    return hits.groupBy(key).agg(F.min("istat").alias("istat"))


def assign_features(features: DataFrame, areas: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every map feature with the istat of the area containing it, NULL when none does."""
    found = containing_area(features, areas, cell)
    return features.select("feature_id").join(found, "feature_id", "left")


def tagged_facilities(features: DataFrame, typologies: Sequence[str] = FACILITY_TYPES) -> DataFrame:
    """Map features whose leisure tag is a facility type; name is the `name` tag or NULL."""
    leisure = F.try_element_at(F.col("tags"), F.lit("leisure"))
    return features.where(leisure.isin(*typologies)).select(
        "feature_id", "lat", "lng",
        F.try_element_at(F.col("tags"), F.lit("name")).alias("name"),
        leisure.alias("typology"),
    )


def places_from_map(features: DataFrame, areas: DataFrame, typologies: Sequence[str] = FACILITY_TYPES,
                    cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Map features tagged as sports facilities, placed in the municipality containing them.

    Features inside no area are dropped.
    """
    sports = tagged_facilities(features, typologies)
    found = containing_area(sports, areas, cell)
    return sports.join(found, "feature_id").select(
        "feature_id", "name", "typology", F.col("istat").alias("municipality")
    )
