"""Jobs on a register, a map and deliveries made up for the test, with results worked out by hand."""

import datetime
import glob
import json
from collections import Counter

import pytest

from tests.conftest import write_parquet
from titikcek.operators import dashboard
from titikcek.operators.validation import StrictCoordinateError
from titikcek.plans import boundary, deliveries, pipeline, reports
from titikcek.schema import (
    BOUNDARY_SCHEMA, DUMP_SCHEMA, FLAGGED_COLUMNS, LABEL_INVALID, LABEL_OK, LABEL_OUTSIDE, REGISTER_COLUMNS, REGISTER_SCHEMA,
)


def record(idsbr, lon, lat, status="valid", result="1", **more):
    return {"idsbr": idsbr, "longitude_gc": lon, "latitude_gc": lat, "latlong_status_gc": status, "gcs_result": result} | more


def area(x, y, width):
    return json.dumps({"type": "Polygon", "coordinates": [[[x, y], [x + width, y], [x + width, y + 1], [x, y + 1], [x, y]]]})


REGISTER = [
    record("1", "100.5", "5.5", kdkab="01", nmkab="A", nmkec="A1", nmdesa="x", gc_username="u"),
    record("2", "110", "5.5", kdkab="01", nmkab="A", nmkec="A1", nmdesa="x", gc_username="u"),
    record("3", "110", "5,5", kdkab="01", nmkab="A", nmkec="A2", nmdesa="y", gc_username="v"),
    record("4", "5.5", "100.5", kdkab="02", nmkab="B", nmkec="B1", nmdesa="z", gc_username="v"),
    record("5", " ", None, "invalid", kdkab="02", nmkab="B", nmkec="B2", nmdesa="", gc_username="v"),
    record("6", "101.5", "5.5", "invalid", kdkab=None, nmkab=None, nmkec="A1", nmdesa="w"),
    record("6", "101.5", "5.5", kdkab="02", nmkab="B", nmkec="B1", nmdesa="z"),
    record("7", "0", "-91", result="2", kdkab="02", nmkab="B"),
    record(None, "100.5", "5.5", kdkab="02", nmkab="B", nmkec="B1", nmdesa="z"),
    record("10", "110", "5.5", nmkec="A1", nmdesa="w"),
]
AREAS = [
    ("18010100010001", "L", "A", "A1", "x", area(100, 5, 2)),
    ("18010100010002", "L", "A", "A2", "y ", area(101, 5, 2)),
    ("18010100010002", "L", "A", "A2", "y ", area(101, 5, 2)),
    ("1802", "L", "B", "B1", "z", json.dumps({"type": "Polygon", "coordinates": [[[120, 5], [121, 5], [121, 6]]]})),
    (None, "L", "B", "B1", None, None),
]
DAYS = [datetime.datetime(2026, 1, d, tzinfo=datetime.timezone.utc) for d in (2, 3)]
LINES = [
    ("a.json", 1, DAYS[0], json.dumps(record("1", "110", "5.5", extra=[1]))),
    ("a.json", 2, DAYS[0], '{"idsbr": "2", "skor_kalo": 1.50'),
    ("b.json", 1, DAYS[1], json.dumps(record("2", "100.5", "5.5", extra=None))),
    ("b.json", 2, DAYS[1], json.dumps(record("8", "110", "5.5", extra="é"))),
    ("b.json", 3, DAYS[1], json.dumps(record("9", "100.5", "5.5"))),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    write_parquet(spark, [tuple(r.get(c) for c in REGISTER_COLUMNS) for r in REGISTER], REGISTER_SCHEMA, folder, "biz_register")
    write_parquet(spark, AREAS, BOUNDARY_SCHEMA, folder, "sls_boundary")
    names = {"file_name": 0, "line_no": 1, "dumped_at": 2, "body": 3}
    write_parquet(spark, [tuple(line[names[f]] for f in DUMP_SCHEMA.names) for line in LINES], DUMP_SCHEMA, folder, "biz_dump")
    return folder


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns or "*").collect())


def test_points_inside_and_outside(spark, tables):
    got = bag(pipeline.points_outside(spark, tables), "idsbr", "outside")
    assert got == {("1", False): 1, ("2", True): 1, ("3", True): 1, ("4", True): 1, ("6", False): 3, (None, False): 1, ("10", True): 1}


def test_results_are_attached_by_id(spark, tables):
    got = bag(pipeline.attach_spatial_result(spark, tables), "idsbr", "latlong_status_gc", "outside")
    assert got == {("1", "valid", False): 1, ("2", "valid", True): 1, ("3", "valid", True): 1, ("4", "valid", True): 1, ("5", "invalid", None): 1,
                   ("6", "invalid", False): 3, ("6", "valid", False): 3, ("7", "valid", None): 1, (None, "valid", None): 1, ("10", "valid", True): 1}


def test_one_village_for_each_point(spark, tables):
    got = bag(pipeline.point_single_village(spark, tables), "idsbr", "idsls", "match_count")
    assert got == {("1", "18010100010001", 1): 1, ("2", None, 0): 1, ("3", None, 0): 1, ("4", None, 0): 1,
                   ("6", "18010100010001", 3): 1, (None, "18010100010001", 1): 1, ("10", None, 0): 1}


def test_strict_coordinates_name_the_bad_row(spark, tables, tmp_path):
    with pytest.raises(StrictCoordinateError, match="idsbr='3'"):
        pipeline.strict_coordinates(spark, tables)
    spark.read.parquet(f"{tables}/biz_register.parquet").where("idsbr <> '3'").write.parquet(f"{tmp_path}/biz_register.parquet")
    assert bag(pipeline.strict_coordinates(spark, str(tmp_path)), "idsbr", "lon", "lat") == {
        ("1", 100.5, 5.5): 1, ("2", 110.0, 5.5): 1, ("4", 5.5, 100.5): 1, ("6", 101.5, 5.5): 1, ("10", 110.0, 5.5): 1}


def test_swapped_coordinates(spark, tables):
    assert bag(reports.swapped_coordinates(spark, tables)) == {("4", "100.5", "5.5", "18010100010001"): 1}


@pytest.mark.parametrize("kab,kec,effective,subdistricts,villages", [
    ("Semua", "Semua", "Semua", {"A1", "A2", "B1"}, {"x", "y", "z", "w"}),
    ("A", "Semua", "Semua", {"A1", "A2"}, {"x", "y"}),
    ("A", "A2", "A2", {"A1", "A2"}, {"y"}),
    ("A", "B1", "Semua", {"A1", "A2"}, {"x", "y"}),
    ("Semua", "A1", "A1", {"A1", "A2", "B1"}, {"x", "w"}),
    ("C", "A1", "Semua", set(), set()),
])
def test_cascading_options(spark, tables, kab, kec, effective, subdistricts, villages):
    got = pipeline.cascading_facets(spark, tables, kab, kec).collect()
    assert {r.value for r in got if r.level == "kec"} == subdistricts
    assert {r.value for r in got if r.level == "desa"} == villages
    assert len(got) == len(subdistricts) + len(villages) and {r.effective_kec for r in got} <= {effective}


def test_filters_combine(spark, tables):
    found = pipeline.map_anomalies(spark, tables)
    for choice, ids in [({}, {"2", "3", "4", "10", None}), ({"kab": "A"}, {"2", "3"}), ({"kab": "A", "user": "v"}, {"3"}), ({"user": "v"}, {"3", "4"}),
                        ({"kec": "A1"}, {"2", "10"}), ({"kab": "B", "desa": "z"}, {"4", None}), ({"kab": "A", "kec": "B1"}, set())]:
        assert bag(dashboard.filter_facets(found, **choice), "idsbr") == {(i,): 1 for i in ids}, choice


def test_regions_of_a_choice(spark, tables):
    assert bag(pipeline.region_filter(spark, tables), "idsls").total() == 5
    assert bag(pipeline.region_filter(spark, tables, kab="A", kec="A2"), "idsls", "nmdesa") == {("18010100010002", "y "): 2}
    assert bag(pipeline.region_filter(spark, tables, kab="B", desa="z"), "idsls") == {("1802",): 1}


def test_exported_points_come_back(spark, tables):
    sent = pipeline.export_anomaly_geojson_rows(pipeline.flagged(spark, tables))
    assert bag(pipeline.geojson_points_roundtrip(spark, tables)) == bag(sent) != {}


def test_whole_job_writes_every_stage(spark, tables, tmp_path):
    got = bag(pipeline.ground_check_job(spark, tables, str(tmp_path / "job")), "idsbr", "vflag_006")
    assert got == {("1", LABEL_OUTSIDE): 1, ("2", LABEL_OK): 1, ("8", LABEL_OUTSIDE): 1, ("9", LABEL_OK): 1}
    assert [r.body for r in spark.read.parquet(f"{tmp_path}/job/quarantine").collect()] == [LINES[1][3]]
    assert bag(spark.read.parquet(f"{tmp_path}/job/staged_register"), "idsbr") == {(i,): 1 for i in "1289"}
    assert bag(pipeline.read_anomaly_geojson(spark, f"{tmp_path}/job/anomali_titik"), "idsbr", "lon", "lat") == {("1", 110.0, 5.5): 1, ("8", 110.0, 5.5): 1}
    for file in glob.glob(f"{tmp_path}/job/anomali_titik/part-*"):
        with open(file, encoding="utf-8") as text:
            assert all(list(f["properties"]) == [*FLAGGED_COLUMNS, "lon", "lat"] for f in json.load(text)["features"])


def test_a_failed_stage_stops_the_job(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/biz_dump.parquet").write.parquet(f"{tmp_path}/biz_dump.parquet")
    with pytest.raises(Exception, match="sls_boundary"):
        pipeline.ground_check_job(spark, str(tmp_path), str(tmp_path / "job"))
    assert glob.glob(f"{tmp_path}/job/staged_register/*.parquet") and not glob.glob(f"{tmp_path}/job/anomali_titik*")


def test_anomalies_changed_by_deliveries(spark, tables):
    # Either row of business 6 may stay after the merge, and one of them is an anomaly by itself.
    assert bag(deliveries.anomaly_changes(spark, tables).where("idsbr <> '6'"), "idsbr", "before_anomaly", "after_anomaly", "change") == {
        ("1", False, True, "new"): 1, ("2", True, False, "resolved"): 1, ("8", False, True, "new"): 1}


def test_anomalies_of_each_delivery_day(spark, tables):
    assert bag(deliveries.dump_day_anomaly_trend(spark, tables)) == {(DAYS[0].date(), 1, 1): 1, (DAYS[1].date(), 3, 1): 1}


def test_keys_and_types_of_each_file(spark, tables):
    got = {(r.file_name, r.key): (r.line_count, r.types, r.missing_count) for r in deliveries.schema_drift_report(spark, tables).collect()}
    assert got["a.json", "extra"] == (1, ["array"], 0)
    assert got["b.json", "extra"] == (2, ["null", "string"], 1)
    assert got["b.json", "idsbr"] == (3, ["string"], 0)
    assert len(got) == 12


def test_missing_values_of_each_district(spark, tables):
    got = {(r.column_name, r.kdkab): (r.row_count, r.missing_count, r.missing_share) for r in reports.register_completeness(spark, tables).collect()}
    assert len(got) == 3 * len(REGISTER_COLUMNS)
    assert got["idsbr", "02"] == (5, 1, 0.2) and got["longitude_gc", "02"] == (5, 1, 0.2)
    assert got["nmdesa", "02"] == (5, 2, 0.4) and got["kdkab", None] == (2, 2, 1.0)


def test_kinds_of_coordinate_text(spark, tables):
    assert bag(reports.coordinate_quality_profile(spark, tables)) == {
        ("latitude_gc", 1, 0, 8, 1, 0, 0, 2): 1, ("longitude_gc", 0, 1, 9, 0, 0, 1, 0): 1}


def test_faults_of_boundaries(spark, tables):
    assert bag(boundary.boundary_validity(spark, tables), "idsls", "problem", "copies") == {
        ("18010100010002", "duplicate_feature", 2): 2, ("18010100010002", "name_spaces", 2): 2, ("1802", "bad_id", 1): 1,
        ("1802", "unclosed_ring", 1): 1, ("1802", "short_ring", 1): 1, (None, "null_id", 1): 1, (None, "null_geometry", 1): 1}


def test_labels(spark, tables):
    got = bag(pipeline.flagged(spark, tables), "idsbr", "vflag_006")
    assert got == {("1", LABEL_OK): 1, ("2", LABEL_OUTSIDE): 1, ("3", LABEL_OUTSIDE): 1, ("4", LABEL_OUTSIDE): 1, ("5", LABEL_INVALID): 1,
                   ("6", LABEL_OK): 6, ("7", LABEL_OK): 1, (None, LABEL_INVALID): 1, ("10", LABEL_OUTSIDE): 1}
