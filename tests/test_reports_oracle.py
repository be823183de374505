"""Report queries against DuckDB SQL over the same tables."""

import pytest

from tests.conftest import as_bag
from titikcek.plans import reports

CASES = [
    ("officer_anomaly_rates", reports.OFFICER_ANOMALY_RATES_SQL),
    ("top_officers_by_anomalies", reports.TOP_OFFICERS_BY_ANOMALIES_SQL),
    ("village_anomaly_rates", reports.VILLAGE_ANOMALY_RATES_SQL),
    ("uncovered_villages", reports.UNCOVERED_VILLAGES_SQL),
    ("status_breakdown", reports.STATUS_BREAKDOWN_SQL),
    ("hierarchy_code_mismatch", reports.HIERARCHY_CODE_MISMATCH_SQL),
    ("grid_density", reports.GRID_DENSITY_SQL),
    ("declared_vs_located_district", reports.DECLARED_VS_LOCATED_DISTRICT_SQL),
    ("kbli_division_counts", reports.KBLI_DIVISION_COUNTS_SQL),
    ("officer_district_spread", reports.OFFICER_DISTRICT_SPREAD_SQL),
    ("gc_shift_distance", reports.GC_SHIFT_DISTANCE_SQL),
    ("duplicate_idsbr", reports.DUPLICATE_IDSBR_SQL),
    ("duplicate_locations", reports.DUPLICATE_LOCATIONS_SQL),
    ("code_name_conflicts", reports.CODE_NAME_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, duck, name, sql):
    got = getattr(reports, name)(spark, sf001).collect()
    assert as_bag(got) == as_bag(duck.sql(sql).fetchall())


def test_approx_distinct_within_bounds(spark, sf001, duck):
    got = {r.kdkab: r.approx_businesses for r in reports.approx_distinct_businesses_by_district(spark, sf001).collect()}
    exact = dict(duck.sql("SELECT kdkab, count(DISTINCT idsbr) FROM biz_register GROUP BY kdkab").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), k


def test_shift_quantiles_rank_bounds(spark, sf001):
    shifts = {}
    for r in reports.gc_shift_distance(spark, sf001).collect():
        shifts.setdefault(r.kdkab, []).append(r.shift_m)
    import math
    for r in reports.approx_shift_quantiles(spark, sf001).collect():
        vals = sorted(shifts[r.kdkab])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50_m), (0.9, r.p90_m), (0.99, r.p99_m)):
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_review_sample_counts(spark, sf001, duck):
    got = reports.review_sample_by_district(spark, sf001).collect()
    per = {}
    for r in got:
        per[r.kdkab] = per.get(r.kdkab, 0) + 1
    assert len({r.idsbr for r in got}) == len(got)
    sql = reports.FLAGGED_SQL + """
    , c AS (SELECT idsbr, min(kdkab) AS kdkab FROM flagged WHERE vflag_006 <> 'sesuai' AND idsbr IS NOT NULL
            GROUP BY idsbr)
    SELECT kdkab, least(25, count(*)) FROM c GROUP BY kdkab"""
    assert per == dict(duck.sql(sql).fetchall())
