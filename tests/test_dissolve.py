"""Unions of areas against positions, squares and shapes worked out by hand. All shapes are made up for the tests."""

import json
import random

import numpy as np
import pytest

from titikcek.operators.dissolve import union_outline
from titikcek.plans.boundary import dissolve_file
from titikcek.sinks.geojson import write_areas


def edges(shapes):
    """Rows of shape, x1, y1, x2, y2; a shape is a list of rings."""
    return np.array([(k, *a, *b) for k, rings in enumerate(shapes) for ring in rings for a, b in zip(ring, [*ring[1:], ring[0]], strict=True)], float).reshape(-1, 5)


def inside(x, y, rings):
    crossed = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]], strict=True):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1):
                crossed += 1
    return crossed % 2 == 1


def square(x, y, size=1):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]


@pytest.mark.parametrize("shapes, pieces, area, length, holes", [
    ([[square(0, 0)], [square(1, 0)]], 1, 2, 6, 0),
    ([[square(0, 0)], [square(0, 0)]], 1, 1, 4, 0),
    ([[square(0, 0)], [square(1, 1)]], 2, 2, 8, 0),
    ([[square(0, 0, 2)], [square(1, 1, 2)]], 1, 7, 12, 0),
    ([[square(x, y)] for x in range(3) for y in range(3) if (x, y) != (1, 1)], 1, 8, 16, 1),
    ([[square(0, 0, 3), square(1, 1)], [square(1, 1)]], 1, 9, 12, 0),
    ([[square(0, 0, 5), square(1, 1, 3)], [square(2, 2)]], 2, 17, 36, 1),
    ([[square(x, y)] for x in range(4) for y in range(4) if (x, y) not in ((1, 1), (2, 2))], 1, 14, 24, 2),
    ([[[(0, 0), (4, 0), (4, 4), (0, 4)], [(0, 0), (2, 1), (1, 2)]]], 1, 14.5, 16 + 2 * 5**0.5 + 2**0.5, 1),
    ([[square(0, 0)], [[(1, 0.25), (2, 0), (2, 1), (1, 0.75)]]], 1, 1.75, 3 + 0.5 + 1 + 2 * 1.0625**0.5, 0),
    ([[[(0, 0), (1, 1), (2, 0)]], [[(0, 1), (1, 0), (2, 1)]]], 1, 1.5, 4 + 2 * 2**0.5, 0),
    ([], 0, 0, 0, 0),
])
def test_known_unions(shapes, pieces, area, length, holes):
    found, outline = union_outline(edges(shapes))
    measured = sum(abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(r, np.roll(r, -1, axis=0), strict=True))) / 2 * (1 if k == 0 else -1) for p in found for k, r in enumerate(p))
    assert (len(found), measured, outline, sum(len(p) - 1 for p in found)) == (pieces, pytest.approx(area), pytest.approx(length), holes)


@pytest.mark.parametrize("grid", [True, False])
def test_unions_cover_the_same_positions(grid):
    draw = random.Random(7)
    place = (lambda: draw.randrange(0, 17) / 4) if grid else (lambda: draw.uniform(0, 4))
    for _ in range(120):
        shapes = []
        for _ in range(draw.randrange(1, 9)):
            middle = place(), place()
            ring = sorted({(place(), place()) for _ in range(draw.randrange(3, 7))}, key=lambda p: np.arctan2(p[1] - middle[1], p[0] - middle[0]))
            shapes.append([ring] if len(ring) > 2 else [square(*middle)])
        found, _ = union_outline(edges(shapes))
        rings = [ring.tolist() for polygon in found for ring in polygon]
        for _ in range(60):
            x, y = draw.uniform(-0.2, 4.2), draw.uniform(-0.2, 4.2)
            assert inside(x, y, rings) == any(inside(x, y, s) for s in shapes)
            assert sum(inside(x, y, polygon) for polygon in found) == inside(x, y, rings)


def test_outlines_of_all_levels_from_a_file(spark, tmp_path):
    text = lambda *rings: json.dumps({"type": "Polygon", "coordinates": [[*r, r[0]] for r in rings]})
    rows = [("18010010010001", text(square(0, 0))), ("18010010010002", text(square(1, 0))), ("18010010010002", text(square(1, 0))), ("18010010020001", text(square(2, 0))),
            ("18010020010001", json.dumps({"type": "MultiPolygon", "coordinates": [[[*square(0, 1), (0, 1)]], [[*square(9, 9), (9, 9)]]]})), (None, text(square(5, 5))), ("18010020010001", None)]
    write_areas(spark.createDataFrame([(i, "{name}", g) for i, g in rows], "idsls string, nmkab string, geometry string"), str(tmp_path / "file"), "areas")
    found = {(r.level, r.code): (r.part_count, r.area_sq_deg, r.outline_deg) for r in dissolve_file(spark, str(tmp_path / "file"), str(tmp_path / "out")).collect()}
    assert found == {("desa", "1801001001"): (1, 2, 6), ("desa", "1801001002"): (1, 1, 4), ("desa", "1801002001"): (2, 2, 8),
                     ("kec", "1801001"): (1, 3, 8), ("kec", "1801002"): (2, 2, 8), ("kab", "1801"): (2, 5, 14)}
    written = [json.loads("".join(f.read_text() for f in (tmp_path / "out/geojson" / level).glob("part-*"))) for level in ("desa", "kec", "kab")]
    assert [len(w["features"]) for w in written] == [3, 2, 1] and written[2]["features"][0]["properties"]["code"] == "1801"
