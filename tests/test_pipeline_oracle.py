"""The pipeline's queries against DuckDB SQL over the same tables."""

import pytest

from tests.conftest import as_bag
from titikcek.plans import pipeline

CASES = [
    ("points_in_villages", pipeline.points_in_villages, pipeline.POINTS_IN_VILLAGES_SQL),
    ("anomalies", pipeline.anomalies, pipeline.ANOMALIES_SQL),
    ("export_anomaly_geojson", pipeline.export_anomaly_geojson, pipeline.EXPORT_ANOMALY_GEOJSON_SQL),
    ("anomalies_by_district", pipeline.anomalies_by_district, pipeline.ANOMALIES_BY_DISTRICT_SQL),
    ("checkable_records", pipeline.checkable_records, pipeline.CHECKABLE_RECORDS_SQL),
    ("lenient_coordinates", pipeline.lenient_coordinates, pipeline.LENIENT_COORDINATES_SQL),
    ("village_ids", pipeline.village_ids, pipeline.VILLAGE_IDS_SQL),
    ("district_counts", pipeline.district_counts, pipeline.DISTRICT_COUNTS_SQL),
    ("located_anomalies", pipeline.located_anomalies, pipeline.LOCATED_ANOMALIES_SQL),
    ("facet_filter", pipeline.facet_filter, pipeline.FACET_FILTER_SQL),
    ("anomaly_total", pipeline.anomaly_total, pipeline.ANOMALY_TOTAL_SQL),
    ("anomaly_extent", pipeline.anomaly_extent, pipeline.ANOMALY_EXTENT_SQL),
    ("facet_values", pipeline.facet_values, pipeline.FACET_VALUES_SQL),
    ("dashboard_cube", pipeline.dashboard_cube, pipeline.DASHBOARD_CUBE_SQL),
    ("recap_listing", pipeline.recap_listing, pipeline.RECAP_LISTING_SQL),
    ("marker_rows", pipeline.marker_rows, pipeline.MARKER_ROWS_SQL),
    ("job_summary_counts", pipeline.job_summary_counts, pipeline.JOB_SUMMARY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, query, sql):
    got = query(spark, sf001).collect()
    expected = duck.sql(sql).fetchall()
    assert as_bag(got) == as_bag(expected)


def test_validate_register_matches_sql(spark, sf001, duck):
    got = pipeline.validate_register(spark, sf001).collect()
    assert as_bag(got) == as_bag(duck.sql(pipeline.VALIDATE_REGISTER_SQL).fetchall())


def test_anomalies_by_district_order(spark, sf001):
    rows = pipeline.anomalies_by_district(spark, sf001).collect()
    keys = [(-r.anomaly_count, r.nmkab) for r in rows]
    assert keys == sorted(keys)
