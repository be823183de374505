"""Hand-built register and boundary rows with known outcomes (all values made up for the test)."""

import json
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import write_parquet
from titikcek.operators.spatial import cover_cells, prepare_features, spatial_join_within
from titikcek.operators.validation import StrictCoordinateError
from titikcek.plans import pipeline
from titikcek.schema import BOUNDARY_SCHEMA, LABEL_INVALID, LABEL_OK, LABEL_OUTSIDE, REGISTER_COLUMNS, REGISTER_SCHEMA


def _square(x0, y0, x1, y1, clockwise=False):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring[::-1] if clockwise else ring


POLY_A = {"type": "Polygon", "coordinates": [_square(104, -6, 105, -5), _square(104.25, -5.5, 104.5, -5.25, True)]}
POLY_B = {"type": "Polygon", "coordinates": [_square(105, -6, 106, -5, True)]}
POLY_C = {"type": "Polygon", "coordinates": [_square(105.5, -6, 106.5, -5)]}
# Concave L shape and a two-part multipolygon, away from the squares above.
POLY_L = {"type": "Polygon", "coordinates": [[[110, 0], [112, 0], [112, 1], [111, 1], [111, 2], [110, 2], [110, 0]]]}
MULTI = {"type": "MultiPolygon", "coordinates": [[_square(120, 0, 121, 1)], [_square(122, 0, 123, 1)]]}
TRIANGLE = {"type": "Polygon", "coordinates": [[[130, 0], [132, 0], [131, 2], [130, 0]]]}

BOUNDARIES = [
    ("18010010010001", "P", "KAB A", "KEC A", "DESA A", json.dumps(POLY_A)),
    ("18020010010001", "P", "KAB B", "KEC B", "DESA B", json.dumps(POLY_B)),
    ("18030010010001", "P", "KAB C", "KEC C", "DESA C", json.dumps(POLY_C)),
    ("18040010010001", "P", "KAB L", "KEC L", "DESA L", json.dumps(POLY_L)),
    ("18050010010001", "P", "KAB M", "KEC M", "DESA M", json.dumps(MULTI)),
    ("18060010010001", "P", "KAB T", "KEC T", "DESA T", json.dumps(TRIANGLE)),
    (None, "P", "KAB N", "KEC N", "DESA N", None),
]


def _row(idsbr, gcs, status, lon, lat, kdkab="01"):
    r = dict.fromkeys(REGISTER_COLUMNS)
    r.update(idsbr=idsbr, gcs_result=gcs, latlong_status_gc=status, longitude_gc=lon, latitude_gc=lat,
             kdkab=kdkab, nmkab="KAB", gc_username="petugas")
    return tuple(r[c] for c in REGISTER_COLUMNS)


CASES = [
    # idsbr, gcs_result, status, lon, lat, expected labels
    ("a_inside", "1", "valid", "104.75", "-5.75", [LABEL_OK]),
    ("b_outside", "1", "valid", "110", "-7", [LABEL_OUTSIDE]),
    ("c_hole", "1", "valid", "104.375", "-5.375", [LABEL_OUTSIDE]),
    ("d_shared_edge", "1", "valid", "105", "-5.5", [LABEL_OUTSIDE]),
    ("e_overlap", "1", "valid", "105.75", "-5.5", [LABEL_OK, LABEL_OK]),
    ("f_null", "1", "valid", None, None, [LABEL_OUTSIDE]),
    ("g_comma_unchecked", "1", "invalid", "104,75", "-5,75", [LABEL_INVALID]),
    ("h_not_checked", "2", "valid", "110", "-7", [LABEL_OK]),
    ("i_float_result", "1.0", "valid", "110", "-7", [LABEL_OK]),
    ("j_concave_notch", "1", "valid", "111.5", "1.5", [LABEL_OUTSIDE]),
    ("k_concave_inside", "1", "valid", "110.5", "1.5", [LABEL_OK]),
    ("l_multi_second", "1", "valid", "122.5", "0.5", [LABEL_OK]),
    ("m_multi_gap", "1", "valid", "121.5", "0.5", [LABEL_OUTSIDE]),
    ("n_vertex_ray", "1", "valid", "130.5", "0", [LABEL_OUTSIDE]),
    ("o_triangle_in", "1", "valid", "131", "1", [LABEL_OK]),
    ("p_triangle_apex_ray", "1", "valid", "130.5", "2", [LABEL_OUTSIDE]),
    ("q_status_case", "1", "VALID", "104.75", "-5.75", [LABEL_INVALID]),
    ("r_comma_checked", "1", "valid", "104,75", "-5,75", [LABEL_OK]),
]


@pytest.fixture(scope="module")
def case_dir(spark):
    folder = tempfile.mkdtemp(prefix="titikcek-cases-")
    rows = [_row(i, g, s, lon, lat) for i, g, s, lon, lat, _ in CASES]
    rows += [_row(None, "1", "valid", "104.75", "-5.75"), _row("dup", "1", "valid", "104.75", "-5.75"),
             _row("dup", "1", "valid", "104.75", "-5.75")]
    write_parquet(spark, rows, REGISTER_SCHEMA, folder, "biz_register")
    write_parquet(spark, BOUNDARIES, BOUNDARY_SCHEMA, folder, "sls_boundary")
    return folder


def test_validation_labels(spark, case_dir):
    flagged = pipeline.flagged(spark, case_dir).collect()
    by_id = {}
    for r in flagged:
        by_id.setdefault(r.idsbr, []).append(r.vflag_006)
    for idsbr, *_, expected in CASES:
        assert sorted(by_id[idsbr]) == sorted(expected), idsbr
    assert by_id[None] == [LABEL_INVALID]
    assert by_id["dup"] == [LABEL_OK] * 4


def test_strict_mode_fails_on_comma(spark, case_dir):
    with pytest.raises(StrictCoordinateError):
        pipeline.validate_register_strict(spark, case_dir, out_dir=tempfile.mkdtemp() + "/strict")


def test_geojson_excludes_null_points(spark, case_dir):
    rows = pipeline.export_anomaly_geojson(spark, case_dir, out_dir=tempfile.mkdtemp() + "/gj").collect()
    ids = [r.idsbr for r in rows]
    assert "f_null" not in ids
    assert "g_comma_unchecked" in ids
    g = [r for r in rows if r.idsbr == "g_comma_unchecked"][0]
    assert (g.lon, g.lat) == (104.75, -5.75)


def test_zero_anomalies_write_nothing(spark):
    folder = tempfile.mkdtemp(prefix="titikcek-none-")
    write_parquet(spark, [_row("a", "1", "valid", "104.75", "-5.75")], REGISTER_SCHEMA, folder, "biz_register")
    write_parquet(spark, BOUNDARIES[:1], BOUNDARY_SCHEMA, folder, "sls_boundary")
    out = tempfile.mkdtemp() + "/split"
    assert pipeline.split_anomalies_by_district(spark, folder, out_dir=out).count() == 0
    assert pipeline.export_anomaly_geojson(spark, folder, out_dir=tempfile.mkdtemp() + "/gj").count() == 0


@pytest.mark.parametrize("cell", [1.0 / 64, 0.25, 3.0])
@pytest.mark.parametrize("broadcast", [True, False])
def test_grid_join_equals_brute_force(spark, cell, broadcast):
    rnd = random.Random(7)
    pts = [(i, rnd.choice([104.0, 105.0, 105.5]) + rnd.randint(-8, 72) / 64, -6 + rnd.randint(-8, 72) / 64)
           for i in range(400)]
    pts += [(1000 + i, 104 + rnd.random() * 3, -6 + rnd.random() * 1.2) for i in range(400)]
    points = spark.createDataFrame(pts, "pid long, lon double, lat double")
    feats = prepare_features(spark.createDataFrame(BOUNDARIES[:3], BOUNDARY_SCHEMA))
    got = spatial_join_within(points, feats, how="inner", cell_deg=cell,
                              broadcast_bytes=(1 << 40) if broadcast else 0, salt=3)
    got = sorted((r.pid, r.idsls) for r in got.select("pid", "idsls").collect())

    def inside(x, y, rings):
        if any(_on_edge(x, y, r) for r in rings):
            return False
        return sum(_crosses(x, y, r) for r in rings) % 2 == 1

    expected = sorted(
        (pid, b[0]) for pid, x, y in pts for b in BOUNDARIES[:3] if inside(x, y, json.loads(b[5])["coordinates"]))
    assert got == expected


def _crosses(x, y, ring):
    n = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            n += 1
    return n


def _on_edge(x, y, ring):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) \
                and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def test_plan_has_no_python_or_nested_loop(spark, sf001):
    plan = pipeline.flagged(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert F is not None


def _wavy_ring(n, x0, y0, radius):
    """A ring of ``n`` edges around a point, with bays and capes."""
    turns = [2 * math.pi * k / n for k in range(n)]
    ring = [[x0 + radius * (1 + 0.3 * math.sin(9 * t)) * math.cos(t), y0 + radius * (1 + 0.3 * math.sin(9 * t)) * math.sin(t)] for t in turns]
    return [*ring, ring[0]]


@pytest.mark.parametrize("cell", [1.0 / 16, 0.3])
def test_cells_of_a_winding_coast_with_holes_equal_brute_force(spark, cell):
    parts = [[_wavy_ring(700, 105, -5, 1.0), _wavy_ring(90, 105.1, -5, 0.4)], [_wavy_ring(40, 107, -5, 0.2), _square(106.9375, -5.0625, 107, -5)]]
    feature = ("18010010010001", "P", "K", "K", "D", json.dumps({"type": "MultiPolygon", "coordinates": parts}))
    feats = prepare_features(spark.createDataFrame([feature], BOUNDARY_SCHEMA))
    rnd = random.Random(2)
    pts = [(i, rnd.uniform(103.5, 107.5), rnd.uniform(-6.5, -3.5)) for i in range(3000)]
    pts += [(5000 + i, 103.5 + rnd.randint(0, 64) / 16, -6.5 + rnd.randint(0, 48) / 16) for i in range(500)]
    pts += [(6000 + i, *rnd.choice(rnd.choice(parts)[0])) for i in range(100)]
    points = spark.createDataFrame(pts, "pid long, lon double, lat double")
    got = {r.pid for r in spatial_join_within(points, feats, how="inner", cell_deg=cell).collect()}
    expected = {pid for pid, x, y in pts if not any(_on_edge(x, y, r) for p in parts for r in p)
                and any(sum(_crosses(x, y, r) for r in p) % 2 for p in parts)}
    assert got == expected and len(expected) > 500


def test_cells_carry_only_their_own_edges(spark):
    n = 100_000
    feature = ("18010010010001", "P", "K", "K", "D", json.dumps({"type": "Polygon", "coordinates": [_wavy_ring(n, 105, -5, 1.5)]}))
    cells = cover_cells(prepare_features(spark.createDataFrame([feature], BOUNDARY_SCHEMA)))
    sizes = [r.n for r in cells.select(F.expr("aggregate(cell_parts, 0, (acc, p) -> acc + size(p.edges) + size(p.steps))").alias("n")).collect()]
    assert n <= sum(sizes) < 1.1 * n and max(sizes) < n / 50
    assert sizes.count(0) > len(sizes) / 2
