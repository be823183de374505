"""The ground-check pipeline: scalar steps, spatial check, flags and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titikcek.functions.coords import make_point, parse_coord, parse_coord_lenient, parse_coord_strict
from titikcek.functions.text import clean_name, extract_kbli, village_id
from titikcek.operators import cube as C
from titikcek.operators import dashboard as D
from titikcek.operators import validation as V
from titikcek.operators.spatial import prepare_features, spatial_join_within
from titikcek.schema import ALL, FLAG_COLUMN, FLAGGED_COLUMNS, REGISTER_COLUMNS
from titikcek.session import job_dir, read_table, table_path
from titikcek.sinks import districts as S
from titikcek.sinks.geojson import read_feature_collection, write_feature_collection
from titikcek.sinks.tables import stage
from titikcek.sources.dumps import extract_register as parse_dump_records
from titikcek.sources.dumps import quarantine_bad_lines as dump_bad_lines


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "biz_register").select(*REGISTER_COLUMNS)


def boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sls_boundary")


def flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged register as a lazy plan (nothing written)."""
    return V.validate_register(register(spark, data_dir), boundaries(spark, data_dir))


_POINTS_SQL = """
pts AS (
  SELECT row_number() OVER () AS pid, idsbr,
    CASE WHEN regexp_matches(longitude_gc, '^-?[0-9]+([.,][0-9]+)?$')
         THEN CAST(replace(longitude_gc, ',', '.') AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(latitude_gc, '^-?[0-9]+([.,][0-9]+)?$')
         THEN CAST(replace(latitude_gc, ',', '.') AS DOUBLE) END AS lat
  FROM biz_register WHERE gcs_result = '1' AND latlong_status_gc = 'valid'
)"""

# DuckDB SQL over the tables: boundary edges, candidate features by bounding
# box, then crossing parity per part and an on-edge test, with the crossing
# point computed by division rather than by the sign of a cross product.
CONTAINMENT_SQL = """
feats AS (
  SELECT row_number() OVER () AS fid, idsls, json_extract_string(geometry, '$.type') AS gtype, geometry
  FROM sls_boundary WHERE geometry IS NOT NULL
), polys AS (
  SELECT fid, idsls,
    CASE WHEN gtype = 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
         WHEN gtype = 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS parts
  FROM feats
), p AS (SELECT fid, idsls, unnest(parts) AS part, generate_subscripts(parts, 1) AS pi FROM polys
), r AS (SELECT fid, idsls, pi, unnest(part) AS ring FROM p
), v AS (SELECT fid, idsls, pi, ring, unnest(range(1, len(ring) + 1)) AS i FROM r
), edges AS (
  SELECT fid, idsls, pi, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2
  FROM v
), fb AS (
  SELECT fid, idsls, min(least(x1, x2)) AS x0, max(greatest(x1, x2)) AS xm,
         min(least(y1, y2)) AS y0, max(greatest(y1, y2)) AS ym
  FROM edges GROUP BY fid, idsls
), cand AS (
  SELECT pts.pid, pts.lon, pts.lat, fb.fid, fb.idsls FROM pts JOIN fb
    ON pts.lon > fb.x0 AND pts.lon < fb.xm AND pts.lat > fb.y0 AND pts.lat < fb.ym
), tests AS (
  SELECT c.pid, c.fid, c.idsls, e.pi,
    sum(CASE WHEN (e.y1 > c.lat) <> (e.y2 > c.lat)
              AND c.lon < e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (c.lat - e.y1) = (e.y2 - e.y1) * (c.lon - e.x1)
             AND c.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
             AND c.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS touches
  FROM cand c JOIN edges e ON c.fid = e.fid
  GROUP BY c.pid, c.fid, c.idsls, e.pi
), hits AS (
  SELECT pid, fid, idsls FROM tests GROUP BY pid, fid, idsls
  HAVING bool_or(crossings % 2 = 1) AND NOT bool_or(touches)
)"""

POINTS_IN_VILLAGES_SQL = "WITH " + _POINTS_SQL + "," + CONTAINMENT_SQL + """
SELECT pts.idsbr, pts.lon, pts.lat, hits.idsls,
       CASE WHEN hits.fid IS NOT NULL THEN substr(coalesce(hits.idsls, 'None'), 1, 10) END AS iddesa
FROM pts LEFT JOIN hits ON pts.pid = hits.pid
"""

FLAGGED_SQL = "WITH " + _POINTS_SQL + "," + CONTAINMENT_SQL + """,
res AS (SELECT pts.idsbr, hits.fid IS NULL AS outside FROM pts LEFT JOIN hits ON pts.pid = hits.pid),
flagged AS (
  SELECT r.*, CASE WHEN r.gcs_result = '1' AND res.outside THEN '🙅: kode wilayah gc berada diluar kab/kot & tidak sesuai dengan koordinat di peta wilkerstat'
                   WHEN r.gcs_result = '1' AND res.outside IS NULL THEN '🙅: latlong_status_gc invalid'
                   ELSE 'sesuai' END AS vflag_006
  FROM biz_register r LEFT JOIN res ON r.idsbr = res.idsbr
)"""

VALIDATE_REGISTER_SQL = FLAGGED_SQL + "\nSELECT * FROM flagged"

ANOMALIES_SQL = FLAGGED_SQL + "\nSELECT * FROM flagged WHERE vflag_006 <> 'sesuai'"

_LENIENT = """CASE WHEN regexp_matches(regexp_replace({c}, ',', '.'), '^-?[0-9]+([.][0-9]+)?$')
  THEN CAST(regexp_replace({c}, ',', '.') AS DOUBLE) END"""

MAP_ANOMALIES_SQL = FLAGGED_SQL + """,
map AS (SELECT *, """ + _LENIENT.format(c="longitude_gc") + " AS lon, " + _LENIENT.format(c="latitude_gc") + """ AS lat
        FROM flagged WHERE vflag_006 <> 'sesuai')"""

EXPORT_ANOMALY_GEOJSON_SQL = MAP_ANOMALIES_SQL + "\nSELECT * FROM map WHERE lon IS NOT NULL AND lat IS NOT NULL"

ANOMALIES_BY_DISTRICT_SQL = MAP_ANOMALIES_SQL + """
SELECT CASE WHEN nmkab IS NULL OR nmkab = '' THEN 'Tidak Diketahui' ELSE nmkab END AS nmkab, count(*) AS anomaly_count
FROM map WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"""


# Scalar steps -----------------------------------------------------------------

def checkable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.checkable_records(register(spark, data_dir))


def strict_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed coordinates of checkable rows; fails on any non-decimal text."""
    reg = register(spark, data_dir)
    V.assert_strict_coordinates(reg)
    return V.checkable_records(reg).select(
        "idsbr", parse_coord_strict("longitude_gc").alias("lon"), parse_coord_strict("latitude_gc").alias("lat"))


def lenient_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return register(spark, data_dir).select(
        "idsbr", "latitude_gc", "longitude_gc",
        parse_coord_lenient("latitude_gc").alias("lat"), parse_coord_lenient("longitude_gc").alias("lon"))


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    df = register(spark, data_dir).select(
        "idsbr", parse_coord_lenient("longitude_gc").alias("lon"), parse_coord_lenient("latitude_gc").alias("lat"))
    return df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "idsbr", make_point("lon", "lat").alias("geometry"))


def kbli_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return register(spark, data_dir).select("idsbr", "kegiatan_usaha", extract_kbli("kegiatan_usaha").alias("KBLI"))


def district_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = register(spark, data_dir).where(F.col("nmkab").isNotNull()).select("kdkab", "nmkab").distinct()
    return pairs.select(
        "kdkab", "nmkab", clean_name("nmkab").alias("clean_name"),
    ).withColumn("file_name", F.concat(F.lit("SBR_"), F.coalesce("kdkab", F.lit("")), F.lit("_"), F.col("clean_name")))


def village_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return boundaries(spark, data_dir).select("idsls", village_id("idsls").alias("iddesa"))


# Spatial check ------------------------------------------------------------------

def points_in_villages(spark: SparkSession, data_dir: str) -> DataFrame:
    features = prepare_features(boundaries(spark, data_dir))
    return V.points_in_villages(register(spark, data_dir), features)


def points_outside(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.points_outside(points_in_villages(spark, data_dir))


def attach_spatial_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.attach_spatial_result(register(spark, data_dir), points_outside(spark, data_dir))


def point_single_village(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checkable row once, with the smallest containing feature id and the match count.

    The point side carries a row key so that the per-row reduction after the
    join is a plain grouped aggregate (partial aggregation happens map-side).
    """
    reg = register(spark, data_dir)
    pts = V.checkable_points(reg).withColumn("_row", F.monotonically_increasing_id())
    features = prepare_features(boundaries(spark, data_dir))
    matched = spatial_join_within(pts, features, how="left", feature_cols=["idsls", "iddesa"])
    return matched.groupBy("_row").agg(
        F.first("idsbr").alias("idsbr"), F.first("lon").alias("lon"), F.first("lat").alias("lat"),
        F.min("idsls").alias("idsls"), F.count("iddesa").alias("match_count"),
    ).drop("_row")


def validate_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag the register and write the flagged table (replacing an earlier run)."""
    out_dir = out_dir or job_dir(spark, "flagged_register", table_path(data_dir, "biz_register"))
    return stage(spark, flagged(spark, data_dir), out_dir)


def validate_register_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The strict check: raises before writing when a checkable coordinate is not a plain decimal."""
    out_dir = out_dir or job_dir(spark, "flagged_register_strict", table_path(data_dir, "biz_register"))
    df = V.validate_register(register(spark, data_dir), boundaries(spark, data_dir), strict=True)
    return stage(spark, df, out_dir)


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.anomalies(flagged(spark, data_dir))


def located_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.map_anomalies(flagged(spark, data_dir)).select("idsbr", FLAG_COLUMN, "lon", "lat")


# Exports ------------------------------------------------------------------------

def export_anomaly_geojson_rows(flagged_df: DataFrame) -> DataFrame:
    return D.map_anomalies(flagged_df).select(*FLAGGED_COLUMNS, "lon", "lat")


def export_anomaly_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the map anomalies as ``anomali_titik`` FeatureCollections; returns the exported rows."""
    out_dir = out_dir or job_dir(spark, "anomali_titik", table_path(data_dir, "biz_register"))
    rows = export_anomaly_geojson_rows(flagged(spark, data_dir))
    write_feature_collection(rows, out_dir, "anomali_titik")
    return read_anomaly_geojson(spark, out_dir)


def read_anomaly_geojson(spark: SparkSession, path: str) -> DataFrame:
    props = T.StructType([T.StructField(c, T.StringType()) for c in FLAGGED_COLUMNS])
    return read_feature_collection(spark, path, props).select(*FLAGGED_COLUMNS, "lon", "lat")


def geojson_points_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_dir(spark, "anomali_titik_roundtrip", table_path(data_dir, "biz_register"))
    write_feature_collection(export_anomaly_geojson_rows(flagged(spark, data_dir)), path, "anomali_titik")
    return read_anomaly_geojson(spark, path)


def split_anomalies_by_district(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "kabupaten_split_anomali", table_path(data_dir, "biz_register"))
    return S.export_anomalies_by_district(spark, V.anomalies(flagged(spark, data_dir)), out_dir)


def convert_register_by_district(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "sbr_by_district", table_path(data_dir, "biz_register"))
    return S.convert_register_by_district(spark, register(spark, data_dir), out_dir)


# Counts -------------------------------------------------------------------------

def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return register(spark, data_dir).groupBy("kdkab").agg(F.count(F.lit(1)).alias("row_count")) \
        .orderBy(F.col("kdkab").asc_nulls_first())


def district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.district_names(register(spark, data_dir))


def job_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts printed by the job, as one row (two aggregates joined on a constant key)."""
    f = flagged(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(FLAG_COLUMN) != "sesuai").alias("anomaly_rows"),
    )
    r = register(spark, data_dir).agg(
        F.count(F.lit(1)).alias("register_rows"),
        F.count(extract_kbli("kegiatan_usaha")).alias("kbli_rows"),
        (F.count_distinct("kdkab") + F.max(F.when(F.col("kdkab").isNull(), 1).otherwise(0))).alias("district_count"),
    )
    # Both sides are single rows; a constant key keeps this an ordinary equi-join.
    return f.withColumn("_k", F.lit(1)).join(r.withColumn("_k", F.lit(1)), "_k").select(
        "total_rows", "anomaly_rows", "register_rows", "kbli_rows",
        F.coalesce(F.col("district_count"), F.lit(0)).cast("bigint").alias("district_count"))


# Dashboards ---------------------------------------------------------------------

def map_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.map_anomalies(flagged(spark, data_dir))


def facet_filter(spark: SparkSession, data_dir: str, kab: str = ALL, kec: str = ALL, desa: str = ALL,
                 user: str = ALL) -> DataFrame:
    return D.facet_rows(map_anomalies(spark, data_dir), kab=kab, kec=kec, desa=desa, user=user)


def anomaly_total(spark: SparkSession, data_dir: str, kab: str = ALL, kec: str = ALL, desa: str = ALL,
                  user: str = ALL) -> DataFrame:
    return D.anomaly_total(map_anomalies(spark, data_dir), kab=kab, kec=kec, desa=desa, user=user)


def anomalies_by_district(spark: SparkSession, data_dir: str, kab: str = ALL, kec: str = ALL, desa: str = ALL,
                          user: str = ALL) -> DataFrame:
    return D.anomalies_by_district(map_anomalies(spark, data_dir), kab=kab, kec=kec, desa=desa, user=user)


def anomaly_extent(spark: SparkSession, data_dir: str, kab: str = ALL, kec: str = ALL, desa: str = ALL,
                   user: str = ALL) -> DataFrame:
    return D.anomaly_extent(map_anomalies(spark, data_dir), kab=kab, kec=kec, desa=desa, user=user)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.facet_values(map_anomalies(spark, data_dir))


def cascading_facets(spark: SparkSession, data_dir: str, kab: str = ALL, kec: str = ALL) -> DataFrame:
    return D.cascading_facets(map_anomalies(spark, data_dir), kab=kab, kec=kec)


def write_dashboard_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the numbers of all filter choices, replacing an earlier run; the functions of ``operators.cube`` answer from the result."""
    out_dir = out_dir or job_dir(spark, "dashboard_cube", table_path(data_dir, "biz_register"))
    cube = C.anomaly_cube(map_anomalies(spark, data_dir))
    return stage(spark, cube.repartition("filters", "nmkab"), out_dir, ["filters"]).withColumn("filters", F.lpad(F.col("filters").cast("string"), 4, "0"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and extent of the map anomalies for every choice of filters."""
    return write_dashboard_cube(spark, data_dir).drop("filters")


def region_filter(spark: SparkSession, data_dir: str, kab: str = ALL, kec: str = ALL, desa: str = ALL) -> DataFrame:
    return D.region_filter(boundaries(spark, data_dir), kab=kab, kec=kec, desa=desa)


def marker_rows(spark: SparkSession, data_dir: str, kab: str = ALL, kec: str = ALL, desa: str = ALL,
                user: str = ALL) -> DataFrame:
    return D.marker_rows(flagged(spark, data_dir), kab=kab, kec=kec, desa=desa, user=user)


def recap_listing(spark: SparkSession, data_dir: str, kab: str = ALL, user: str = ALL) -> DataFrame:
    return D.recap_listing(flagged(spark, data_dir), kab=kab, user=user)


# Deliveries ---------------------------------------------------------------------

def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "biz_dump")


def extract_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every delivery line; write the staged register and the quarantine of bad lines."""
    out_dir = out_dir or job_dir(spark, "extract", table_path(data_dir, "biz_dump"))
    d = dump(spark, data_dir)
    stage(spark, dump_bad_lines(d), f"{out_dir}/quarantine")
    return stage(spark, parse_dump_records(d), f"{out_dir}/staged_register")


def ground_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries to flagged register, district outputs and GeoJSON; each stage reads the last one's output.

    A failing stage raises, so later stages never run.
    """
    out_dir = out_dir or job_dir(spark, "ground_check_job", table_path(data_dir, "biz_dump"),
                                 table_path(data_dir, "sls_boundary"))
    d = dump(spark, data_dir)
    stage(spark, dump_bad_lines(d), f"{out_dir}/quarantine")
    staged = stage(spark, parse_dump_records(d), f"{out_dir}/staged_register")
    flagged_df = stage(spark, V.validate_register(staged, boundaries(spark, data_dir)), f"{out_dir}/flagged_register")
    S.export_anomalies_by_district(spark, V.anomalies(flagged_df), f"{out_dir}/kabupaten_split_anomali")
    write_feature_collection(export_anomaly_geojson_rows(flagged_df), f"{out_dir}/anomali_titik", "anomali_titik")
    return flagged_df


CHECKABLE_RECORDS_SQL = "SELECT * FROM biz_register WHERE gcs_result = '1' AND latlong_status_gc = 'valid'"

LENIENT_COORDINATES_SQL = "SELECT idsbr, latitude_gc, longitude_gc, " + _LENIENT.format(c="latitude_gc") + \
    " AS lat, " + _LENIENT.format(c="longitude_gc") + " AS lon FROM biz_register"

VILLAGE_IDS_SQL = "SELECT idsls, substr(coalesce(idsls, 'None'), 1, 10) AS iddesa FROM sls_boundary"

DISTRICT_COUNTS_SQL = "SELECT kdkab, count(*) AS row_count FROM biz_register GROUP BY kdkab ORDER BY kdkab NULLS FIRST"

LOCATED_ANOMALIES_SQL = MAP_ANOMALIES_SQL + """
SELECT idsbr, vflag_006, lon, lat FROM map WHERE lon IS NOT NULL AND lat IS NOT NULL"""

FACET_FILTER_SQL = MAP_ANOMALIES_SQL + """
SELECT idsbr, nama_usaha, nmkab, nmkec, nmdesa, gc_username, vflag_006, lon, lat FROM map
WHERE lon IS NOT NULL AND lat IS NOT NULL"""

ANOMALY_TOTAL_SQL = MAP_ANOMALIES_SQL + """
SELECT count(*) AS anomaly_count FROM map WHERE lon IS NOT NULL AND lat IS NOT NULL"""

ANOMALY_EXTENT_SQL = MAP_ANOMALIES_SQL + """
SELECT count(*) AS point_count, min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM map WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)"""

FACET_VALUES_SQL = MAP_ANOMALIES_SQL + """,
m AS (SELECT * FROM map WHERE lon IS NOT NULL AND lat IS NOT NULL),
fv AS (SELECT 'nmkab' AS facet, nmkab AS value FROM m UNION ALL SELECT 'nmkec', nmkec FROM m
      UNION ALL SELECT 'nmdesa', nmdesa FROM m UNION ALL SELECT 'gc_username', gc_username FROM m)
SELECT DISTINCT facet, value FROM fv WHERE value IS NOT NULL AND value <> ''"""

DASHBOARD_CUBE_SQL = MAP_ANOMALIES_SQL + """,
m AS (SELECT nullif(nullif(nmkab, ''), 'Semua') AS kab, nullif(nullif(nmkec, ''), 'Semua') AS kec, nullif(nullif(nmdesa, ''), 'Semua') AS desa,
             nullif(nullif(gc_username, ''), 'Semua') AS usr, lon, lat, isfinite(lon) AND isfinite(lat) AS ok
      FROM map WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT coalesce(kab, 'Semua') AS nmkab, coalesce(kec, 'Semua') AS nmkec, coalesce(desa, 'Semua') AS nmdesa, coalesce(usr, 'Semua') AS gc_username,
       count(*) AS anomaly_count, count(*) FILTER (ok) AS point_count, min(lon) FILTER (ok) AS min_lon, min(lat) FILTER (ok) AS min_lat,
       max(lon) FILTER (ok) AS max_lon, max(lat) FILTER (ok) AS max_lat
FROM m GROUP BY CUBE (kab, kec, desa, usr)
HAVING (grouping(kab) = 1 OR kab IS NOT NULL) AND (grouping(kec) = 1 OR kec IS NOT NULL)
   AND (grouping(desa) = 1 OR desa IS NOT NULL) AND (grouping(usr) = 1 OR usr IS NOT NULL)"""

RECAP_LISTING_SQL = FLAGGED_SQL + """
SELECT nmkab, nmkec, nmdesa, idsbr, latitude_gc, longitude_gc, gc_username, vflag_006 FROM flagged
WHERE vflag_006 <> 'sesuai'"""

MARKER_ROWS_SQL = FLAGGED_SQL + """,
m AS (SELECT *,
  CASE WHEN regexp_matches(replace(latitude_gc, ',', '.'), '^-?[0-9]+([.][0-9]+)?$') THEN CAST(replace(latitude_gc, ',', '.') AS DOUBLE) END AS lat,
  CASE WHEN regexp_matches(replace(longitude_gc, ',', '.'), '^-?[0-9]+([.][0-9]+)?$') THEN CAST(replace(longitude_gc, ',', '.') AS DOUBLE) END AS lon
  FROM flagged WHERE vflag_006 <> 'sesuai')
SELECT idsbr, lat, lon, nama_usaha, gc_username, vflag_006 FROM m WHERE lat IS NOT NULL AND lon IS NOT NULL"""

JOB_SUMMARY_COUNTS_SQL = FLAGGED_SQL + """
SELECT (SELECT count(*) FROM flagged) AS total_rows,
       (SELECT count(*) FROM flagged WHERE vflag_006 <> 'sesuai') AS anomaly_rows,
       (SELECT count(*) FROM biz_register) AS register_rows,
       (SELECT count(*) FROM (SELECT regexp_replace(regexp_replace(regexp_extract(kegiatan_usaha, 'KBLI:\\s*(\\S+)', 1),
            '\\]+$', ''), ',+$', '') AS k FROM biz_register) WHERE k <> '' AND k <> '-') AS kbli_rows,
       (SELECT count(DISTINCT coalesce(kdkab, chr(0))) FROM biz_register) AS district_count"""
