"""Registers and maps too small to learn from or to search."""

from titikcek.plans.impute import impute_district_learned
from titikcek.plans.reports import nearest_village_distance


def test_no_district_is_large_enough(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/biz_register.parquet").where("kdkab IS NULL OR NOT kdkab RLIKE '^[0-9]{2}$'")
    rows.write.parquet(f"{tmp_path}/biz_register.parquet")
    got = impute_district_learned(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert len(got) == rows.count() > 0
    assert {(r.predicted_kdkab, r.confidence) for r in got} == {(None, 0.0)}


def test_points_stay_when_no_feature_has_an_id(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/biz_register.parquet").write.parquet(f"{tmp_path}/biz_register.parquet")
    spark.read.parquet(f"{sf001}/sls_boundary.parquet").where("idsls IS NULL").write.parquet(f"{tmp_path}/sls_boundary.parquet")
    got = nearest_village_distance(spark, str(tmp_path)).collect()
    assert got and all(r.nearest_idsls is None and r.distance_deg is None for r in got)
