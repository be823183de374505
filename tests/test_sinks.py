"""Outputs for many rows, made up for the test."""

import json

from pyspark.sql import functions as F

from titikcek.schema import REGISTER_COLUMNS
from titikcek.sinks.districts import with_outputs
from titikcek.sinks.geojson import write_feature_collection


def test_rows_of_a_district_are_not_shuffled_into_one_task(spark):
    register = spark.range(100).select(*(F.lit("71").alias(c) for c in REGISTER_COLUMNS))
    names = spark.range(1).select(F.lit("71").alias("_kdkab"), F.lit("KOTA").alias("_name"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = with_outputs(register, names)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "hashpartitioning" not in plan


def test_a_collection_of_many_features_is_one_valid_file(spark, tmp_path):
    rows = spark.range(0, 2501, 1, 1).selectExpr("id", "IF(id % 2 = 0, 'a,b', NULL) AS name", "id / 100 AS lon", "1D AS lat")
    write_feature_collection(rows, str(tmp_path / "out"), "points")
    (file,) = (tmp_path / "out").glob("part-*")
    features = json.loads(file.read_text())["features"]
    assert [f["properties"]["id"] for f in features] == list(range(2501))
    assert features[1]["properties"]["name"] is None and features[100]["geometry"]["coordinates"] == [1.0, 1.0]
