"""Areas that overlap, touch along an edge or meet in a corner, built by hand."""

import json

import pytest

from titikcek.operators.borders import overlaps
from titikcek.plans.boundary import boundary_overlaps, district_contiguity

SCHEMA = "idsls string, nmkab string, geometry string"


def ring(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multi(*parts):
    return json.dumps({"type": "MultiPolygon", "coordinates": parts})


def write(spark, folder, rows):
    spark.createDataFrame([(i, "X", g) for i, g in rows], SCHEMA).write.parquet(f"{folder}/sls_boundary.parquet")
    return str(folder)


def test_common_areas(spark, tmp_path):
    frame = polygon(ring(0, 0, 4, 4), ring(1, 1, 3, 3))
    rows = [
        ("a", frame), ("a", frame),
        ("b", polygon(ring(1, 1, 3, 3))),  # fills the hole
        ("c", polygon(ring(2, 2, 5, 5))),  # 4 less the hole's quarter with a, 1 with b
        ("d", polygon([[4, 0], [6, 0], [5, 2], [4, 0]])),  # touches a in a corner
        ("e", multi([ring(10, 0, 11, 1)], [ring(10.5, 0, 12, 1)])),  # parts that overlap each other
        ("f", polygon([[10, 0], [12, 0], [12, 2], [10, 0]])),  # slanted, crosses the upper edge of e
        ("g", None), (None, frame),
    ]
    got = {(r.idsls_a, r.idsls_b): r.overlap_area for r in boundary_overlaps(spark, write(spark, tmp_path, rows)).collect()}
    assert got == pytest.approx({("a", "c"): 3.0, ("b", "c"): 1.0, ("e", "f"): 1.5})


def test_a_slanted_border_with_other_vertices_is_no_overlap(spark):
    one = polygon([[0, 0], [3, 1], [0, 1], [0, 0]])
    other = polygon([[0, 0], [1.5, 0.5], [3, 1], [3, 0], [0, 0]])
    assert overlaps(spark.createDataFrame([("a", "X", one), ("b", "X", other)], SCHEMA)).count() == 0


def test_pieces_of_a_district(spark, tmp_path):
    rows = [
        ("1801a", polygon(ring(0, 0, 1, 1))), ("1801b", polygon(ring(1, 0.5, 2, 3))),  # partly shared edge
        ("1801c", polygon(ring(2, 3, 3, 4))),  # a corner only
        ("1801d", multi([ring(8, 8, 9, 9)], [ring(2.5, 3.5, 4, 5)])),  # overlaps c
        ("1802a", polygon(ring(1, 0, 2, 0.5))),  # fits in, but belongs to another district
        ("1802b", polygon(ring(40, 0, 41, 1), ring(40.25, 0.25, 40.75, 0.75))), ("1802c", polygon(ring(40.25, 0.25, 40.75, 0.75))),
        ("1802c", polygon(ring(40.25, 0.25, 40.75, 0.75))),
    ]
    got = sorted(tuple(r) for r in district_contiguity(spark, write(spark, tmp_path, rows)).collect())
    assert got == [("01", 4, 2), ("02", 3, 2)]
