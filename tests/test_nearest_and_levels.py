"""The nearest place of every kind and the grouping by k-means, against comparing everything with everything."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from sportmeter.operators.nearest import nearest_of_each_kind


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    p, q, turn = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(half)))


def check_nearest(spark, points: list, places: list) -> None:
    """No place may be nearer than the one that is named."""
    sides = spark.createDataFrame(points, "istat long, lat double, lng double"), spark.createDataFrame(places, "feature_id long, typology string, lat double, lng double")
    got = {(r.istat, r.typology): (r.distance_km, r.feature_id) for r in nearest_of_each_kind(*sides).collect()}
    sound = lambda lat, lng: lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180
    places = [p for p in places if sound(*p[2:])]
    expected = {(i, kind) for i, *at in points if sound(*at) for _, kind, *_ in places}
    assert set(got) == expected
    for i, *at in points:
        for kind in {k for j, k in expected if j == i}:
            near = {f: distance_km(at, to) for f, k, *to in places if k == kind}
            assert got[i, kind][0] == pytest.approx(min(near.values()), abs=1e-6)
            assert near[got[i, kind][1]] == pytest.approx(got[i, kind][0], abs=1e-6)


def test_nearest_places_all_over_the_globe(spark):
    rng = random.Random(1)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    points = [(i, *anywhere()) for i in range(40)] + [(100, 90.0, 5.0), (101, -90.0, 0.0), (102, 0.0, 180.0), (103, 10.0, -180.0), (104, None, 1.0), (105, 1.0, 181.0), (106, float("nan"), 1.0)]
    places = [(i, rng.choice("ab"), *anywhere()) for i in range(120)] + [(500, "far", -45.0, -171.0), (501, "line", 0.0, -179.99), (502, "line", 0.0, 179.0), (503, "bad", 91.0, 0.0), (504, "a", None, None)]
    check_nearest(spark, points, places)


def test_a_dense_town_far_away(spark):
    rng = random.Random(2)
    town = [(i, "a", 45 + rng.gauss(0, 0.02), 9 + rng.gauss(0, 0.02)) for i in range(300)] + [(900 + i, "a", 45.0, 9.0) for i in range(50)]
    check_nearest(spark, [(1, 45.0, 9.0), (2, 45.001, 9.2), (3, -40.0, 175.0), (4, 46.0, -171.0)], town)


def test_no_places_give_no_rows(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "istat long, lat double, lng double")
    assert nearest_of_each_kind(points, spark.createDataFrame([], "feature_id long, typology string, lat double, lng double")).count() == 0


def squares(rows: np.ndarray, groups: np.ndarray) -> float:
    return sum(((rows[groups == g] - rows[groups == g].mean(0)) ** 2).sum() for g in set(groups.tolist()))
