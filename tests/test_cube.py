"""The dashboard cube against the queries that it stands in for, on small rows made up for the test."""

import random

import pytest

from titikcek.operators import cube as C
from titikcek.operators import dashboard as D
from titikcek.schema import ALL

SCHEMA = "idsbr string, nmkab string, nmkec string, nmdesa string, gc_username string, lon double, lat double"


@pytest.fixture(scope="module")
def anomalies(spark):
    draw = random.Random(3)
    pick = lambda prefix, n: draw.choice([None, "", f"{prefix}1 ", *(f"{prefix}{k}" for k in range(n))])
    number = lambda: draw.choice([draw.uniform(-90, 90)] * 9 + [float("nan"), float("inf")])
    return spark.createDataFrame([(str(k), pick("kab", 3), pick("kec", 4), pick("desa", 5), pick("user", 3), number(), number()) for k in range(400)], SCHEMA).cache()


def same(a, b):
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_answers_from_the_table_alone(spark, anomalies, tmp_path):
    C.anomaly_cube(anomalies).write.parquet(str(tmp_path / "cube"))
    cube = spark.read.parquet(str(tmp_path / "cube")).cache()
    assert cube.select(*C.SELECTORS).distinct().count() == cube.count() > 400
    same(C.options(cube), D.facet_values(anomalies))
    for choice in ({}, {"kab": "kab1"}, {"kec": "kec2", "user": "user0"}, {"kab": "kab0", "kec": "kec1", "desa": "desa3"}, {"kab": "kab1 ", "user": "user1"}, {"desa": "none"}):
        same(C.total(cube, **choice), D.anomaly_total(anomalies, **choice))
        same(C.extent(cube, **choice), D.anomaly_extent(anomalies, **choice))
        assert C.by_district(cube, **choice).collect() == D.anomalies_by_district(anomalies, **choice).collect()


@pytest.mark.parametrize("kab, kec", [(ALL, ALL), ("kab1", "kec2"), ("kab1", "gone"), (ALL, "kec0"), ("gone", "kec1")])
def test_cascading_options(anomalies, kab, kec):
    found = D.cascading_facets(anomalies, kab, kec)
    same(C.cascading_options(C.anomaly_cube(anomalies), kab, kec), found)
    rows = [r for r in anomalies.collect() if kab in (ALL, r.nmkab)]
    kept = kec if kec in {r.nmkec for r in rows} else ALL
    expected = {("kec", r.nmkec, kept) for r in rows if r.nmkec} | {("desa", r.nmdesa, kept) for r in rows if r.nmdesa and kept in (ALL, r.nmkec)}
    assert {tuple(r) for r in found.collect()} == expected


def test_an_empty_map_has_a_total_of_zero(spark):
    assert [tuple(r) for r in C.anomaly_cube(spark.createDataFrame([], SCHEMA)).collect()] == [(ALL, ALL, ALL, ALL, 0, 0, None, None, None, None, "0000")]
