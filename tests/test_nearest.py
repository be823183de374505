"""The nearest feature of points anywhere on the globe, on a map and points made up for the test."""

import json
import math
import random

from titikcek.operators.spatial import edges_in_question, nearest_feature, prepare_features


def test_far_points_meet_few_edges_and_find_the_nearest(spark):
    rng = random.Random(5)
    corners = [(100 + k % 20 / 8, -6 + k // 20 / 8) for k in range(400)]
    squares = {f"{k:04d}": [(x, y), (x + 0.1, y), (x + 0.1, y + 0.1), (x, y + 0.1), (x, y)] for k, (x, y) in enumerate(corners)}
    areas = spark.createDataFrame([(k, json.dumps({"type": "Polygon", "coordinates": [ring]})) for k, ring in squares.items()], "idsls string, geometry string")
    spots = [(rng.uniform(99, 104), rng.uniform(-7, -2)) for _ in range(60)] + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)] + [(0.0, 0.0), (100.1125, -6.5), (180.0, 90.0)] * 2
    points = spark.createDataFrame([(k, *p) for k, p in enumerate(spots)], "k int, lon double, lat double")

    def distance(p, a, b):
        d = (b[0] - a[0], b[1] - a[1])
        t = max(0, min(1, ((p[0] - a[0]) * d[0] + (p[1] - a[1]) * d[1]) / (d[0] ** 2 + d[1] ** 2)))
        return math.dist(p, (a[0] + t * d[0], a[1] + t * d[1]))

    got = {r.k: r for r in nearest_feature(points, prepare_features(areas), "k").collect()}
    assert len(got) == len(spots)
    for k, p in enumerate(spots):
        all_distances = {name: min(distance(p, a, b) for a, b in zip(ring, ring[1:])) for name, ring in squares.items()}
        least = min(all_distances.values())
        assert math.isclose(got[k].distance_deg, least, abs_tol=1e-12)
        assert all_distances[got[k].nearest_idsls] <= least + 1e-12

    edges = spark.createDataFrame([(*a, *b) for ring in squares.values() for a, b in zip(ring, ring[1:])], "x1 double, y1 double, x2 double, y2 double")
    places = points.selectExpr("lon AS _px", "lat AS _py").distinct()
    assert edges_in_question(places, edges).count() < places.count() * 1600 / 20
