"""Largest distance within groups of positions, against all pairs. All positions are made up for the test."""

import math
import random

import pytest

from titikcek.operators.spread import largest_spread


def metres(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def test_spread_matches_all_pairs(spark):
    draw = random.Random(5)
    near = lambda x, y, r: (x + draw.uniform(-r, r), y + draw.uniform(-r, r))
    groups = {
        "one": [(105.0, -5.0)] * 3, "zero": [(0.0, 0.0), (-0.0, -0.0)], "two": [(105.0, -5.0), (105.00001, -5.0)],
        "date line": [near(179.999, 0, 0.002) for _ in range(200)] + [(-179.999, 0.0)], "pole": [(draw.uniform(-180, 180), 89.99) for _ in range(200)],
        "site": [near(105, -5, 0.01) for _ in range(900)], "far": [(0.0, 0.0), *(near(105, -5, 0.01) for _ in range(900))],
        "ring": [(105 + 0.01 * math.cos(k), 0.01 * math.sin(k)) for k in range(700)], "world": [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(600)],
        "line": [(100 + k / 999, 0.0) for k in range(500)],
    }
    rows = [(k, *p) for k, own in groups.items() for p in own] + [("none", None, 1.0), ("site", 3.0, None), (None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "idsbr string, lon double, lat double").repartition(4)
    for few in (100, 5000):
        got = {r.idsbr: (r.point_count, r.max_spread_m) for r in largest_spread(frame.unionByName(frame), "idsbr", few).collect()}
        assert got == {k: (len(set(own)), pytest.approx(max(metres(a, b) for a in own for b in own), rel=1e-9, abs=1e-6)) for k, own in groups.items()}
    assert largest_spread(frame.limit(0), "idsbr").collect() == []


def test_a_business_with_very_many_positions(spark):
    """A disc of 100,000 positions with one pair just beyond it."""
    points = spark.range(100_000).selectExpr("'x' AS idsbr", "105 + 0.01 * sqrt(id / 1e5) * cos(id) AS lon", "0.01 * sqrt(id / 1e5) * sin(id) AS lat")
    ends = spark.createDataFrame([("x", 105.0, 0.0101), ("x", 105.0, -0.0101)], "idsbr string, lon double, lat double")
    found = largest_spread(points.unionByName(ends), "idsbr").collect()
    assert [(r.point_count, r.max_spread_m) for r in found] == [(100_002, pytest.approx(metres((105, 0.0101), (105, -0.0101)), rel=1e-9))]
