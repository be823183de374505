"""Summaries of the flagged register: officers, villages, districts and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.coords import DECIMAL_PATTERN, in_lat_range, in_lon_range, parse_coord
from titikcek.functions.geo import haversine_m
from titikcek.functions.text import WHITESPACE_CLASS, extract_kbli
from titikcek.operators import validation as V
from titikcek.operators.ranking import top_k_per_group
from titikcek.operators.spatial import prepare_features, spatial_join_within
from titikcek.plans.pipeline import CONTAINMENT_SQL, FLAGGED_SQL, _POINTS_SQL, boundaries, flagged, register
from titikcek.schema import FLAG_COLUMN, LABEL_INVALID, LABEL_OK, REGISTER_COLUMNS

_BLANK = f"^[{WHITESPACE_CLASS}]*$"
_TWO_DIGITS = r"^[0-9]{2}\z"


def _is_anomaly():
    return F.col(FLAG_COLUMN) != LABEL_OK


def officer_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per officer: flagged rows, outside-map rows, invalid-status rows and their share."""
    f = flagged(spark, data_dir)
    return f.groupBy("gc_username").agg(
        F.count(F.lit(1)).alias("flagged_rows"),
        F.count_if(F.col(FLAG_COLUMN).startswith("🙅: kode wilayah")).alias("outside_rows"),
        F.count_if(F.col(FLAG_COLUMN) == LABEL_INVALID).alias("invalid_rows"),
    ).withColumn("anomaly_rate", ((F.col("outside_rows") + F.col("invalid_rows")) / F.col("flagged_rows")).cast("double"))


def top_officers_by_anomalies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` officers with most anomalies per district (ties by name)."""
    a = V.anomalies(flagged(spark, data_dir)).where(
        F.col("gc_username").isNotNull() & F.col("kdkab").isNotNull() & (F.col("kdkab") != ""))
    counts = a.groupBy("kdkab", "gc_username").agg(F.count(F.lit(1)).alias("anomaly_count"))
    top = top_k_per_group(counts, ["kdkab"], [F.col("anomaly_count").desc(), F.col("gc_username").asc()], k)
    return top.select("kdkab", F.col("rank").cast("int"), "gc_username", "anomaly_count")


def village_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = flagged(spark, data_dir)
    return f.groupBy("kode_wilayah").agg(
        F.count(F.lit(1)).alias("flagged_rows"),
        F.count_if(_is_anomaly()).alias("anomaly_rows"),
        F.count_distinct("idsbr").alias("businesses"),
    ).select("kode_wilayah", "flagged_rows", "anomaly_rows",
             (F.col("anomaly_rows") / F.col("flagged_rows")).cast("double").alias("anomaly_rate"), "businesses")


def uncovered_villages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped villages with no checkable ground-check point strictly inside any of their features."""
    b = boundaries(spark, data_dir)
    reg = register(spark, data_dir)
    mapped = b.where(F.col("idsls").isNotNull() & F.col("geometry").isNotNull())
    villages = mapped.groupBy(F.substring("idsls", 1, 10).alias("iddesa")).agg(
        F.min("nmkab").alias("nmkab"), F.min("nmdesa").alias("nmdesa"))
    features = prepare_features(mapped)
    hits = spatial_join_within(V.checkable_points(reg), features, how="inner").select("iddesa").distinct()
    declared = reg.where(F.col("kode_wilayah").isNotNull()).groupBy(F.col("kode_wilayah").alias("iddesa")) \
        .agg(F.count(F.lit(1)).alias("declared_rows"))
    return (
        villages.join(hits, "iddesa", "left_anti")
        .join(declared, "iddesa", "left")
        .select("iddesa", "nmkab", "nmdesa", F.coalesce("declared_rows", F.lit(0)).alias("declared_rows"))
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return register(spark, data_dir).groupBy("kdkab", "gcs_result", "latlong_status_gc") \
        .agg(F.count(F.lit(1)).alias("row_count"))


def kbli_division_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    kbli = extract_kbli("kegiatan_usaha")
    division = F.when(kbli.rlike("^[0-9]{2}"), F.substring(kbli, 1, 2))
    return register(spark, data_dir).groupBy("kdkab", division.alias("division")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("idsbr").alias("businesses"))


def register_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column and district: one grouped pass, then unpivoted."""
    reg = register(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull() | F.col(c).rlike(_BLANK)).alias(f"m_{i}") for i, c in enumerate(REGISTER_COLUMNS)]
    wide = reg.groupBy("kdkab").agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing_count"))
        for i, c in enumerate(REGISTER_COLUMNS)
    ]))
    return wide.select("kdkab", "row_count", pairs.alias("p")).select(
        "p.column_name", "kdkab", "row_count", "p.missing_count",
        (F.col("p.missing_count") / F.col("row_count")).cast("double").alias("missing_share"))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-check points per 0.01-degree cell, and how many belong to anomalous rows."""
    rows = V.with_row_anomaly(register(spark, data_dir), boundaries(spark, data_dir))
    rows = rows.select(parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"), "any_anomaly")
    rows = rows.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return rows.groupBy(
        F.floor(F.col("lon") * 100).cast("bigint").alias("cell_x"),
        F.floor(F.col("lat") * 100).cast("bigint").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("point_count"), F.count_if("any_anomaly").alias("anomaly_points"))


def hierarchy_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["kode_wilayah", "kdprov", "kdkab", "kdkec", "kddesa"]
    reg = register(spark, data_dir)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.col("kode_wilayah") != F.concat("kdprov", "kdkab", "kdkec", "kddesa"))
    return reg.where(cond).select("idsbr", *cols)


def approx_distinct_businesses_by_district(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per district (relative error about ``rsd``)."""
    return register(spark, data_dir).groupBy("kdkab").agg(
        F.approx_count_distinct("idsbr", rsd).alias("approx_businesses"))


def gc_shift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = register(spark, data_dir).select(
        "idsbr", "kdkab",
        parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"),
        parse_coord("longitude").alias("reg_lon"), parse_coord("latitude").alias("reg_lat"))
    ok = in_lon_range("lon") & in_lat_range("lat") & in_lon_range("reg_lon") & in_lat_range("reg_lat")
    return reg.where(ok).select(
        "idsbr", "kdkab", haversine_m(F.col("reg_lon"), F.col("reg_lat"), F.col("lon"), F.col("lat")).alias("shift_m"))


def approx_shift_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the position shift per district."""
    s = gc_shift_distance(spark, data_dir)
    q = F.percentile_approx("shift_m", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("kdkab").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "kdkab", "n", F.col("q")[0].alias("p50_m"), F.col("q")[1].alias("p90_m"), F.col("q")[2].alias("p99_m"))


def officer_district_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = register(spark, data_dir).where(F.col("gc_username").isNotNull() & F.col("kdkab").rlike(_TWO_DIGITS))
    per = reg.groupBy("gc_username", "kdkab").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("gc_username").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("districts"),
        F.min_by("kdkab", F.struct((-F.col("n")).alias("neg"), F.col("kdkab"))).alias("main_kdkab"),
        F.max("n").alias("_top"),
    ).select("gc_username", "rows", "districts", "main_kdkab",
             (F.col("_top") / F.col("rows")).cast("double").alias("main_share"))


def review_sample_by_district(spark: SparkSession, data_dir: str, per_district: int = 25, seed: int = 17) -> DataFrame:
    """Up to ``per_district`` anomalous ids per district, drawn uniformly by a seeded hash."""
    a = V.anomalies(flagged(spark, data_dir)).where(F.col("idsbr").isNotNull())
    cands = a.groupBy("idsbr").agg(F.min("kdkab").alias("kdkab"))
    keyed = cands.withColumn("_u", F.xxhash64(F.lit(seed), "idsbr"))
    top = top_k_per_group(keyed, ["kdkab"], [F.col("_u"), F.col("idsbr")], per_district)
    return top.select("kdkab", "idsbr")


def declared_vs_located_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared village against the village the point falls in, per checkable row."""
    reg = register(spark, data_dir)
    rows = V.checkable_records(reg).select(
        "idsbr", "kode_wilayah", parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"),
    ).withColumn("_row", F.monotonically_increasing_id())
    m = spatial_join_within(rows, prepare_features(boundaries(spark, data_dir)), how="left")
    per = m.groupBy("_row").agg(
        F.first("idsbr").alias("idsbr"), F.first("kode_wilayah").alias("kode_wilayah"),
        F.min(F.when(F.col("idsls").isNotNull(), F.substring("idsls", 1, 10))).alias("located_desa"))
    status = (
        F.when(F.col("located_desa").isNull(), "unlocated")
        .when(F.col("located_desa") == F.col("kode_wilayah"), "same_village")
        .when(F.substring("located_desa", 1, 4) == F.substring("kode_wilayah", 1, 4), "same_district")
        .otherwise("other_district")
    )
    return per.select("idsbr", "kode_wilayah", "located_desa", status.alias("status"))


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points outside every feature that fall inside one with latitude and longitude swapped."""
    rows = register(spark, data_dir).select(
        "idsbr", "latitude_gc", "longitude_gc",
        parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"),
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    features = prepare_features(boundaries(spark, data_dir))
    inside = spatial_join_within(rows.select("_row", "lon", "lat"), features, how="inner").select("_row").distinct()
    outside = rows.join(inside, "_row", "left_anti")
    swapped = spatial_join_within(outside, features, lon="lat", lat="lon", how="inner")
    return swapped.groupBy("_row").agg(
        F.first("idsbr").alias("idsbr"), F.first("latitude_gc").alias("latitude_gc"),
        F.first("longitude_gc").alias("longitude_gc"), F.min("idsls").alias("swapped_idsls"),
    ).drop("_row")


def duplicate_idsbr(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = register(spark, data_dir).where(F.col("idsbr").isNotNull())
    return reg.groupBy("idsbr").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*REGISTER_COLUMNS)).alias("distinct_rows"),
    ).where(F.col("row_count") >= 2).withColumn("exact_copies_only", F.col("distinct_rows") == 1)


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = register(spark, data_dir).select(
        "idsbr", "gc_username", parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"))
    reg = reg.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return reg.groupBy("lon", "lat").agg(
        F.count_distinct("idsbr").alias("business_count"),
        F.count_distinct("gc_username").alias("officer_count"),
        F.count(F.lit(1)).alias("row_count"),
    ).where(F.col("business_count") >= 2)


def coordinate_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, malformed, comma-decimal, zero and out-of-range counts of the coordinate text."""
    reg = register(spark, data_dir)
    comma = r"^-?[0-9]+,[0-9]+\z"
    aggs = []
    for field, limit in (("latitude_gc", 90.0), ("longitude_gc", 180.0)):
        c = F.col(field)
        v = parse_coord(field)
        plain, com = c.rlike(DECIMAL_PATTERN), c.rlike(comma)
        blank = c.isNotNull() & c.rlike(_BLANK)
        aggs.append(F.struct(
            F.lit(field).alias("field"),
            F.count_if(c.isNull()).alias("null_count"),
            F.count_if(blank).alias("empty_count"),
            F.count_if(plain).alias("plain_count"),
            F.count_if(com).alias("comma_count"),
            F.count_if(c.isNotNull() & ~blank & ~plain & ~com).alias("other_count"),
            F.count_if(v == 0).alias("zero_count"),
            F.count_if(v.isNotNull() & ((v < -limit) | (v > limit))).alias("out_of_range_count"),
        ))
    return reg.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("r")).select("r.*")


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes carrying several names, across register and boundary map."""
    reg = register(spark, data_dir)
    b = boundaries(spark, data_dir)
    parts = [
        reg.select(F.lit("kab").alias("level"), F.col("kdkab").alias("code"), F.col("nmkab").alias("name")),
        reg.select(F.lit("kec"), F.concat("kdkab", "kdkec"), F.col("nmkec")),
        reg.select(F.lit("desa"), F.col("kode_wilayah"), F.col("nmdesa")),
        b.select(F.lit("kab"), F.substring("idsls", 3, 2), F.col("nmkab")),
        b.select(F.lit("kec"), F.substring("idsls", 3, 5), F.col("nmkec")),
        b.select(F.lit("desa"), F.substring("idsls", 1, 10), F.col("nmdesa")),
    ]
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionAll(p)
    pairs = pairs.where(F.col("code").isNotNull() & F.col("name").isNotNull()).distinct()
    return pairs.groupBy("level", "code").agg(
        F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"),
    ).where(F.col("name_count") >= 2)


# DuckDB SQL over the same tables, stating what each report returns. -------------

_PARSE = "CASE WHEN regexp_matches({c}, '^-?[0-9]+([.,][0-9]+)?$') THEN CAST(replace({c}, ',', '.') AS DOUBLE) END"

OFFICER_ANOMALY_RATES_SQL = FLAGGED_SQL + """
SELECT gc_username, count(*) AS flagged_rows,
       count(*) FILTER (WHERE starts_with(vflag_006, '🙅: kode wilayah')) AS outside_rows,
       count(*) FILTER (WHERE vflag_006 = '🙅: latlong_status_gc invalid') AS invalid_rows,
       (count(*) FILTER (WHERE vflag_006 <> 'sesuai'))::DOUBLE / count(*) AS anomaly_rate
FROM flagged GROUP BY gc_username"""

TOP_OFFICERS_BY_ANOMALIES_SQL = FLAGGED_SQL + """,
c AS (SELECT kdkab, gc_username, count(*) AS anomaly_count FROM flagged
      WHERE vflag_006 <> 'sesuai' AND gc_username IS NOT NULL AND kdkab IS NOT NULL AND kdkab <> ''
      GROUP BY kdkab, gc_username),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kdkab ORDER BY anomaly_count DESC, gc_username) AS rank FROM c)
SELECT kdkab, rank::INTEGER, gc_username, anomaly_count FROM ranked WHERE rank <= 10"""

VILLAGE_ANOMALY_RATES_SQL = FLAGGED_SQL + """
SELECT kode_wilayah, count(*) AS flagged_rows, count(*) FILTER (WHERE vflag_006 <> 'sesuai') AS anomaly_rows,
       (count(*) FILTER (WHERE vflag_006 <> 'sesuai'))::DOUBLE / count(*) AS anomaly_rate,
       count(DISTINCT idsbr) AS businesses
FROM flagged GROUP BY kode_wilayah"""

UNCOVERED_VILLAGES_SQL = "WITH " + _POINTS_SQL + "," + CONTAINMENT_SQL + """,
villages AS (SELECT substr(idsls, 1, 10) AS iddesa, min(nmkab) AS nmkab, min(nmdesa) AS nmdesa
             FROM sls_boundary WHERE idsls IS NOT NULL AND geometry IS NOT NULL GROUP BY 1),
covered AS (SELECT DISTINCT substr(idsls, 1, 10) AS iddesa FROM hits WHERE idsls IS NOT NULL)
SELECT v.iddesa, v.nmkab, v.nmdesa,
       (SELECT count(*) FROM biz_register r WHERE r.kode_wilayah = v.iddesa) AS declared_rows
FROM villages v WHERE v.iddesa NOT IN (SELECT iddesa FROM covered)"""

STATUS_BREAKDOWN_SQL = """
SELECT kdkab, gcs_result, latlong_status_gc, count(*) AS row_count FROM biz_register GROUP BY ALL"""

HIERARCHY_CODE_MISMATCH_SQL = """
SELECT idsbr, kode_wilayah, kdprov, kdkab, kdkec, kddesa FROM biz_register
WHERE kode_wilayah IS NOT NULL AND kdprov IS NOT NULL AND kdkab IS NOT NULL AND kdkec IS NOT NULL
  AND kddesa IS NOT NULL AND kode_wilayah <> kdprov || kdkab || kdkec || kddesa"""

GRID_DENSITY_SQL = FLAGGED_SQL + """,
reg AS (SELECT *, row_number() OVER () AS rid FROM biz_register),
bad AS (SELECT DISTINCT idsbr FROM flagged WHERE vflag_006 <> 'sesuai' AND idsbr IS NOT NULL),
gp AS (SELECT """ + _PARSE.format(c="longitude_gc") + " AS lon, " + _PARSE.format(c="latitude_gc") + """ AS lat,
        gcs_result = '1' AND (idsbr IS NULL OR idsbr IN (SELECT idsbr FROM res WHERE outside)
                              OR idsbr NOT IN (SELECT idsbr FROM res WHERE idsbr IS NOT NULL)) AS anomalous
      FROM reg)
SELECT floor(lon * 100)::BIGINT AS cell_x, floor(lat * 100)::BIGINT AS cell_y, count(*) AS point_count,
       count(*) FILTER (WHERE anomalous) AS anomaly_points
FROM gp WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2"""

DECLARED_VS_LOCATED_DISTRICT_SQL = "WITH " + _POINTS_SQL.replace(
    "SELECT row_number() OVER () AS pid, idsbr,", "SELECT row_number() OVER () AS pid, idsbr, kode_wilayah,") + \
    "," + CONTAINMENT_SQL + """,
loc AS (SELECT pid, min(substr(idsls, 1, 10)) AS located_desa FROM hits WHERE idsls IS NOT NULL GROUP BY pid)
SELECT pts.idsbr, pts.kode_wilayah, loc.located_desa,
  CASE WHEN loc.located_desa IS NULL THEN 'unlocated'
       WHEN loc.located_desa = pts.kode_wilayah THEN 'same_village'
       WHEN substr(loc.located_desa, 1, 4) = substr(pts.kode_wilayah, 1, 4) THEN 'same_district'
       ELSE 'other_district' END AS status
FROM pts LEFT JOIN loc ON pts.pid = loc.pid"""

KBLI_DIVISION_COUNTS_SQL = """
WITH k AS (
  SELECT *, regexp_extract(kegiatan_usaha, 'KBLI:\\s*(\\S+)', 1) AS raw FROM biz_register
), c AS (
  SELECT *, regexp_replace(regexp_replace(raw, '\\]+$', ''), ',+$', '') AS code FROM k
), d AS (
  SELECT kdkab, idsbr, CASE WHEN code <> '' AND code <> '-' AND regexp_matches(code, '^[0-9]{2}')
                             THEN substr(code, 1, 2) END AS division FROM c
)
SELECT kdkab, division, count(*) AS row_count, count(DISTINCT idsbr) AS businesses FROM d GROUP BY ALL"""

OFFICER_DISTRICT_SPREAD_SQL = """
WITH per AS (SELECT gc_username, kdkab, count(*) AS n FROM biz_register
             WHERE gc_username IS NOT NULL AND regexp_matches(kdkab, '^[0-9]{2}$') GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gc_username ORDER BY n DESC, kdkab) AS r,
                  sum(n) OVER (PARTITION BY gc_username) AS rows, count(*) OVER (PARTITION BY gc_username) AS districts
           FROM per)
SELECT gc_username, rows::BIGINT, districts, kdkab AS main_kdkab, n::DOUBLE / rows AS main_share FROM ranked WHERE r = 1"""

GC_SHIFT_DISTANCE_SQL = """
WITH p AS (SELECT idsbr, kdkab, """ + _PARSE.format(c="longitude_gc") + " AS lon, " + \
    _PARSE.format(c="latitude_gc") + " AS lat, " + _PARSE.format(c="longitude") + " AS rlon, " + \
    _PARSE.format(c="latitude") + """ AS rlat FROM biz_register)
SELECT idsbr, kdkab, 2 * 6371000.0 * asin(sqrt(least(1.0, greatest(0.0,
    pow(sin(radians(lat - rlat) / 2), 2) + cos(radians(rlat)) * cos(radians(lat)) * pow(sin(radians(lon - rlon) / 2), 2)))))
    AS shift_m
FROM p WHERE lon BETWEEN -180 AND 180 AND rlon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND rlat BETWEEN -90 AND 90"""

DUPLICATE_IDSBR_SQL = """
SELECT idsbr, count(*) AS row_count, count(DISTINCT biz_register) AS distinct_rows,
       count(DISTINCT biz_register) = 1 AS exact_copies_only
FROM biz_register WHERE idsbr IS NOT NULL GROUP BY idsbr HAVING count(*) >= 2"""

DUPLICATE_LOCATIONS_SQL = """
WITH p AS (SELECT idsbr, gc_username, """ + _PARSE.format(c="longitude_gc") + " AS lon, " + \
    _PARSE.format(c="latitude_gc") + """ AS lat FROM biz_register)
SELECT lon, lat, count(DISTINCT idsbr) AS business_count, count(DISTINCT gc_username) AS officer_count,
       count(*) AS row_count
FROM p WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY lon, lat HAVING count(DISTINCT idsbr) >= 2"""

CODE_NAME_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT 'kab' AS level, kdkab AS code, nmkab AS name FROM biz_register
  UNION ALL SELECT 'kec', kdkab || kdkec, nmkec FROM biz_register
  UNION ALL SELECT 'desa', kode_wilayah, nmdesa FROM biz_register
  UNION ALL SELECT 'kab', substr(idsls, 3, 2), nmkab FROM sls_boundary
  UNION ALL SELECT 'kec', substr(idsls, 3, 5), nmkec FROM sls_boundary
  UNION ALL SELECT 'desa', substr(idsls, 1, 10), nmdesa FROM sls_boundary
), d AS (SELECT DISTINCT * FROM pairs WHERE code IS NOT NULL AND name IS NOT NULL)
SELECT level, code, count(*) AS name_count, list_sort(list(name)) AS names FROM d
GROUP BY level, code HAVING count(*) >= 2"""

REGISTER_COMPLETENESS_COLUMNS_SQL = """
SELECT c.column_name, r.kdkab, count(*) AS row_count,
  count(*) FILTER (WHERE c.v IS NULL OR regexp_matches(c.v, '^\\s*$')) AS missing_count,
  (count(*) FILTER (WHERE c.v IS NULL OR regexp_matches(c.v, '^\\s*$')))::DOUBLE / count(*) AS missing_share
FROM (SELECT *, row_number() OVER () AS rid FROM biz_register) r,
     LATERAL (UNPIVOT (SELECT r.* EXCLUDE (rid)) ON COLUMNS(*) INTO NAME column_name VALUE v) c
GROUP BY ALL"""


def nearest_village_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For checkable points inside no feature: the nearest feature and the planar distance to it.

    Both are null where no feature has an id.
    """
    from titikcek.operators.spatial import nearest_feature
    from titikcek.session import shared_dir

    shared_dir(spark)
    reg = register(spark, data_dir)
    pts = V.checkable_points(reg).where(in_lon_range("lon") & in_lat_range("lat")) \
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    all_features = prepare_features(boundaries(spark, data_dir))
    inside = spatial_join_within(pts.select("_row", "lon", "lat"), all_features, how="inner").select("_row")
    outside = pts.join(inside, "_row", "left_anti").checkpoint()
    named = all_features.where(F.col("idsls").isNotNull())
    near = nearest_feature(outside.select("_row", "lon", "lat"), named, "_row")
    return outside.join(near, "_row", "left").select("idsbr", "nearest_idsls", "distance_deg")


NEAREST_VILLAGE_DISTANCE_SQL = "WITH " + _POINTS_SQL + "," + CONTAINMENT_SQL + """,
outside AS (SELECT * FROM pts WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
            AND pid NOT IN (SELECT pid FROM hits)),
seg AS (SELECT o.pid, o.idsbr, e.idsls,
          greatest(0.0, least(1.0, ((o.lon - e.x1) * (e.x2 - e.x1) + (o.lat - e.y1) * (e.y2 - e.y1))
                                   / (pow(e.x2 - e.x1, 2) + pow(e.y2 - e.y1, 2)))) AS t, o.lon, o.lat, e.x1, e.y1, e.x2, e.y2
        FROM outside o, edges e WHERE e.idsls IS NOT NULL AND NOT (e.x1 = e.x2 AND e.y1 = e.y2)),
d AS (SELECT pid, idsbr, idsls, min(sqrt(pow(lon - (x1 + t * (x2 - x1)), 2) + pow(lat - (y1 + t * (y2 - y1)), 2))) AS dist
      FROM seg GROUP BY pid, idsbr, idsls)
SELECT idsbr, arg_min(idsls, (dist, idsls)) AS nearest_idsls, min(dist) AS distance_deg FROM d GROUP BY pid, idsbr"""


def anomaly_hotspot_clusters(spark: SparkSession, data_dir: str, radius_m: float = 500.0,
                             min_points: int = 5) -> DataFrame:
    """Dense clusters of anomalous ground-check points (core points within ``radius_m``)."""
    from titikcek.operators.clustering import density_clusters
    from titikcek.operators.dashboard import map_anomalies

    pts = map_anomalies(flagged(spark, data_dir)).where(
        F.col("idsbr").isNotNull() & in_lon_range("lon") & in_lat_range("lat")).select("idsbr", "lon", "lat")
    return density_clusters(pts, "idsbr", radius_m, min_points)
