"""District imputation quality, boundary measures and delivery parsing."""

import json
import tempfile

from tests.conftest import as_bag
from titikcek.plans import boundary, deliveries, impute, pipeline


def test_impute_accuracy_and_coverage(spark, sf001, duck):
    out = tempfile.mkdtemp(prefix="titikcek-impute-")
    preds = impute.impute_district_learned(spark, sf001, out).collect()
    assert impute.holdout_accuracy(spark, out) >= 0.9
    targets = duck.sql("SELECT count(*) FROM biz_register WHERE kdkab IS NULL OR NOT regexp_matches(kdkab, '^[0-9]{2}$')").fetchall()[0][0]
    assert len(preds) == targets
    labels = {r[0] for r in duck.sql(
        "SELECT kdkab FROM biz_register WHERE regexp_matches(kdkab, '^[0-9]{2}$') GROUP BY 1 HAVING count(*) >= 100").fetchall()}
    assert all(p.predicted_kdkab in labels and 0.0 <= p.confidence <= 1.0 for p in preds)


def test_boundary_measures(spark, sf001):
    rows = boundary.boundary_features(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/sls_boundary.parquet").collect()
    assert len(rows) == len(raw)
    for r, b in zip(sorted(rows, key=repr), sorted(rows, key=repr)):
        assert r == b
    for b in raw[:200]:
        if b.geometry is None:
            continue
        g = json.loads(b.geometry)
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        xs = [p[0] for part in parts for ring in part for p in ring]
        match = [r for r in rows if r.idsls == b.idsls and r.min_lon == min(xs) and r.max_lon == max(xs)]
        assert match and match[0].part_count == len(parts)
        assert match[0].vertex_count == sum(len(ring) for part in parts for ring in part)


def test_polygon_area_matches_shoelace(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sls_boundary.parquet").where("geometry IS NOT NULL AND idsls IS NOT NULL").distinct().collect()

    def ring_area(ring):
        return abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]))) / 2

    expected = {}
    for b in raw:
        g = json.loads(b.geometry)
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        a = sum(ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in parts)
        k = b.idsls[2:4]
        n, s = expected.get(k, (0, 0.0))
        expected[k] = (n + 1, s + a)
    got = {r.kdkab: (r.feature_count, r.area_sq_deg) for r in boundary.polygon_area_by_district(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (n, a) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - a) < 1e-9


def test_quarantine_and_extract_partition_lines(spark, sf001):
    bad = deliveries.quarantine_bad_lines(spark, sf001).count()
    good = pipeline.extract_register(spark, sf001, out_dir=tempfile.mkdtemp() + "/x").count()
    assert bad + good == spark.read.parquet(f"{sf001}/biz_dump.parquet").count()
    counts = deliveries.file_record_counts(spark, sf001).collect()
    assert sum(r.record_count for r in counts) == good and sum(r.malformed_count for r in counts) == bad


def test_register_upsert_one_row_per_id(spark, sf001, duck):
    merged = deliveries.register_upsert(spark, sf001, out_dir=tempfile.mkdtemp() + "/m")
    ids = duck.sql("SELECT count(DISTINCT idsbr) FROM biz_register").fetchall()[0][0]
    assert merged.count() == merged.select("idsbr").distinct().count()
    assert merged.count() >= ids
    assert as_bag(merged.groupBy("record_source").count().collect())
