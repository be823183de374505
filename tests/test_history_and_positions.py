"""Register history, presence check, map tiles and position repair against plain Python (small rows made up for the tests)."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.test_validation_cases import BOUNDARIES
from titikcek.operators.spatial import prepare_features
from titikcek.plans import history, repair, tiles
from titikcek.schema import BOUNDARY_SCHEMA, REGISTER_COLUMNS, REGISTER_SCHEMA

START = datetime(2026, 1, 5)


def _record(**values):
    return tuple(values.get(c) for c in REGISTER_COLUMNS)


def test_versions_start_only_with_changes(spark):
    days = [("1", None), ("1", None), ("1.0", None), ("1", "x"), ("1", "x"), ("1", None)]
    rows = [_record(idsbr="a", gcs_result=g, gcid=i) + (START + timedelta(days=d), "f", 1) for d, (g, i) in enumerate(days)]
    rows += [_record(idsbr="a", gcs_result="9") + (START, "e", 7), _record(gcid="no id") + (START, "f", 2), _record(idsbr="b") + (START, "f", 3)]
    schema = ", ".join(f"{c} string" for c in REGISTER_COLUMNS) + ", dumped_at timestamp, file_name string, line_no long"
    random.Random(1).shuffle(rows)
    got = history.versions(spark.createDataFrame(rows, schema)).orderBy("idsbr", "version").collect()
    day = lambda d: None if d is None else START + timedelta(days=d)
    assert [(r.idsbr, r.version, r.gcs_result, r.gcid, r.valid_from, r.valid_to, r.changed) for r in got] == [
        ("a", 1, "1", None, day(0), day(2), []), ("a", 2, "1.0", None, day(2), day(3), ["gcs_result"]),
        ("a", 3, "1", "x", day(3), day(5), ["gcid", "gcs_result"]), ("a", 4, "1", None, day(5), None, ["gcid"]),
        ("b", 1, None, None, day(0), None, [])]


def test_marker_cells_of_every_zoom_level(spark):
    rng = random.Random(3)
    points = [(rng.uniform(103, 106), rng.uniform(-6, -3)) for _ in range(80)] * 2 + [(-180.0, 85.0), (179.9, -85.0)]
    got = tiles.marker_cells(spark.createDataFrame(points + [(180.0, 0.0), (0.0, 86.0), (None, None)], "lon double, lat double")).collect()
    want = defaultdict(list)
    for lon, lat in points:
        for z in range(15):
            n, p = 16 * 2 ** z, math.radians(lat)
            want[z, math.floor(n * (lon + 180) / 360), math.floor(n * (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2)].append((lon, lat))
    assert {(r.z, r.cell_x, r.cell_y): r.anomaly_count for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        inside = want[r.z, r.cell_x, r.cell_y]
        assert (r.tile_x, r.tile_y) == (r.cell_x // 16, r.cell_y // 16)
        assert r.lon == pytest.approx(sum(p[0] for p in inside) / len(inside)) and r.lat == pytest.approx(sum(p[1] for p in inside) / len(inside))


def test_first_usable_position_wins(spark):
    cases = {  # id: typed longitude and latitude, registered longitude and latitude, expected source
        "fine": ("104.75", "-5.75", None, None, None), "spaces": (" 104.75", "-5,75\n", None, None, "trimmed"),
        "swapped": ("-5.75", "104.75 ", "104.75", "-5.75", "swapped"), "sent": ("0", "0", "104.75", "-5.75", "resubmitted"),
        "registered": (None, "-", "104.75", "-5.75", "registered"), "lost": ("0", "0", None, "x", "none")}
    rows = [_record(idsbr=k, gcs_result="1", latlong_status_gc="valid", longitude_gc=a, latitude_gc=b, longitude=c, latitude=d) for k, (a, b, c, d, _) in cases.items()]
    register = spark.createDataFrame(rows + rows[-1:], REGISTER_SCHEMA).selectExpr("*", "monotonically_increasing_id() AS row")
    latest = spark.createDataFrame([("sent", "105,25", "-5.5"), ("lost", "0", "0")], "idsbr string, longitude_gc string, latitude_gc string")
    got = repair.propose_positions(register, latest, prepare_features(spark.createDataFrame(BOUNDARIES, BOUNDARY_SCHEMA))).collect()
    assert sorted((r.idsbr, r.source) for r in got) == sorted([(k, v[4]) for k, v in cases.items() if v[4]] + [("lost", "none")])
    assert {(r.lon, r.lat) for r in got if r.source == "resubmitted"} == {(105.25, -5.5)}
