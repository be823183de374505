"""Coordinate text and delivery lines that are easy to misread, and long link chains."""

import json
import random

import pytest
from pyspark.sql import functions as F

from titikcek.functions.coords import parse_coord, parse_coord_lenient, parse_coord_strict, strict_coord_is_bad
from titikcek.operators.graph import connected_components
from titikcek.schema import REGISTER_COLUMNS, SUBMISSION_SCHEMA
from titikcek.sinks.districts import convert_register_by_district
from titikcek.streaming import submissions as SS


@pytest.mark.parametrize("end", ["\n", "\r\n", "\u0085", " ", " ", " "])
def test_a_line_end_after_a_coordinate_is_not_a_number(spark, end):
    row = spark.createDataFrame([("105.2" + end, "105,2" + end, "105.2")], "a string, b string, c string").select(
        parse_coord("a"), parse_coord("b"), parse_coord_lenient("b"), parse_coord_strict("a"), strict_coord_is_bad("a"), parse_coord("c")).first()
    assert tuple(row) == (None, None, None, None, True, 105.2)


# Lines made up for the test: each is whole or damaged in one way.
LINES = [
    ('{"idsbr":"1"}', True), (' {"idsbr":"1"} ', True), ('{"idsbr":"1"}] junk', False), ('{"idsbr":"1"}]', False),
    ('{"idsbr":"1"},{"idsbr":"2"}', False), ('{"idsbr":"1"} {"idsbr":"2"}', False), ('[{"idsbr":"1"}]', False),
    ('{"idsbr":NaN}', False), ('{"idsbr":"1"', False), ("", False), ("null", False), ("{}", True),
]


def test_a_long_chain_is_one_component(spark):
    ids = list(range(1200))
    random.Random(5).shuffle(ids)
    links = [*zip(ids, ids[1:]), (5000, 5001), (7000, 7000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == dict.fromkeys(ids, 0) | {5000: 5000, 5001: 5000, 7000: 7000}


def test_older_receipts_after_a_restart_are_kept(spark, sf001, tmp_path):
    log = spark.read.schema(SUBMISSION_SCHEMA).parquet(f"{sf001}/gc_submission.parquet")
    middle = log.select(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    spark.read.parquet(f"{sf001}/sls_boundary.parquet").write.parquet(f"{folder}/sls_boundary.parquet")
    for part in (log.where(F.col("received_at") >= middle), log.where(F.col("received_at") < middle), log.limit(50)):
        part.write.mode("append").parquet(f"{folder}/gc_submission.parquet")
        SS.run_validate_submissions(spark, folder, out)
    got = [r[0] for r in SS.read_append_table(spark, f"{out}/table", SS.FLAGGED_SCHEMA).select("submission_id").collect()]
    assert sorted(got) == sorted(r[0] for r in log.select("submission_id").distinct().collect())


def test_each_district_code_has_its_own_output(spark, tmp_path):
    rows = [{**dict.fromkeys(REGISTER_COLUMNS), "idsbr": str(i), "kdkab": code, "nmkab": name}
            for i, (code, name) in enumerate([("01", "A"), ("01", "B"), (None, "C"), ("", "C"), ("02", None)])]
    register = spark.createDataFrame([tuple(r[c] for c in REGISTER_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in REGISTER_COLUMNS))
    got = convert_register_by_district(spark, register, str(tmp_path / "out")).collect()
    assert sorted((r.kdkab or repr(r.kdkab), r.nmkab, r.row_count) for r in got) == sorted([("01", "A", 2), ("None", "C", 1), ("''", "C", 1), ("02", "UNKNOWN", 1)])
    files = list((tmp_path / "out").glob("*/*/*.parquet"))
    assert len({f.parent for f in files}) == 4
    assert all(spark.read.parquet(str(f)).columns == [*REGISTER_COLUMNS, "KBLI"] for f in files)
