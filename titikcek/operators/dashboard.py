"""Queries behind the anomaly dashboards: facet filters, counts and options.

The dashboards work on *map anomalies*: anomalies whose ground-check
coordinates parse (first comma as decimal point), i.e. the rows of the
GeoJSON export. Each selector is either ``Semua`` (no filter) or an exact
value; a null never matches a selected value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titikcek.functions.coords import parse_coord, parse_coord_lenient
from titikcek.operators.validation import anomalies
from titikcek.schema import ALL, FLAG_COLUMN, UNKNOWN_DISTRICT


def map_anomalies(flagged: DataFrame) -> DataFrame:
    """Anomalies with parsed ``lon`` and ``lat`` (rows without both dropped)."""
    return (
        anomalies(flagged)
        .withColumn("lon", parse_coord_lenient("longitude_gc"))
        .withColumn("lat", parse_coord_lenient("latitude_gc"))
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    )


def filter_facets(df: DataFrame, kab: str = ALL, kec: str = ALL, desa: str = ALL, user: str = ALL,
                  columns: tuple[str, str, str, str] = ("nmkab", "nmkec", "nmdesa", "gc_username")) -> DataFrame:
    """AND of the selected equalities; ``Semua`` leaves a facet out of the plan."""
    for value, col in zip((kab, kec, desa, user), columns):
        if value is not None and value != ALL:
            df = df.where(F.col(col) == F.lit(value))
    return df


def facet_rows(map_df: DataFrame, **facets) -> DataFrame:
    cols = ["idsbr", "nama_usaha", "nmkab", "nmkec", "nmdesa", "gc_username", FLAG_COLUMN, "lon", "lat"]
    return filter_facets(map_df, **facets).select(*cols)


def anomaly_total(map_df: DataFrame, **facets) -> DataFrame:
    return filter_facets(map_df, **facets).agg(F.count(F.lit(1)).alias("anomaly_count"))


def anomalies_by_district(map_df: DataFrame, **facets) -> DataFrame:
    """Count per district name, largest first; null or empty names grouped as unknown."""
    name = F.when(F.col("nmkab").isNull() | (F.col("nmkab") == ""), F.lit(UNKNOWN_DISTRICT)).otherwise(F.col("nmkab"))
    return (
        filter_facets(map_df, **facets)
        .groupBy(name.alias("nmkab"))
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
        .orderBy(F.col("anomaly_count").desc(), F.col("nmkab").asc())
    )


def anomaly_extent(map_df: DataFrame, **facets) -> DataFrame:
    """Bounding box and count of the finite points; null bounds when there are none."""
    finite = ~F.isnan("lon") & ~F.isnan("lat") & (F.abs("lon") < float("inf")) & (F.abs("lat") < float("inf"))
    return filter_facets(map_df, **facets).where(finite).agg(
        F.count(F.lit(1)).alias("point_count"),
        F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"),
    )


def facet_values(map_df: DataFrame) -> DataFrame:
    """Distinct non-empty option values of the four selectors, one row per (facet, value)."""
    cols = ["nmkab", "nmkec", "nmdesa", "gc_username"]
    stacked = map_df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in cols
    ])).alias("f")).select("f.facet", "f.value")
    return stacked.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def cascading_facets(map_df: DataFrame, kab: str = ALL, kec: str = ALL) -> DataFrame:
    """Subdistrict and village options under the selections; a stale subdistrict resets to all.

    Whether the selected subdistrict still occurs under the selected district
    is one small existence check; the options themselves stay distributed.
    """
    in_kab = filter_facets(map_df, kab=kab)
    effective = kec
    if kec != ALL and in_kab.where(F.col("nmkec") == F.lit(kec)).limit(1).count() == 0:
        effective = ALL
    kec_opts = in_kab.select(F.lit("kec").alias("level"), F.col("nmkec").alias("value"))
    desa_opts = filter_facets(in_kab, kec=effective).select(F.lit("desa").alias("level"), F.col("nmdesa").alias("value"))
    return (
        kec_opts.unionByName(desa_opts)
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
        .withColumn("effective_kec", F.lit(effective))
    )


def region_filter(boundaries: DataFrame, kab: str = ALL, kec: str = ALL, desa: str = ALL) -> DataFrame:
    """Boundary rows for the selected names; the officer selector does not apply."""
    return filter_facets(boundaries, kab=kab, kec=kec, desa=desa).select("idsls", "nmkab", "nmkec", "nmdesa", "geometry")


def marker_rows(flagged: DataFrame, **facets) -> DataFrame:
    """One marker per filtered anomaly with a parsable position (every comma a dot)."""
    df = filter_facets(anomalies(flagged), **facets)
    df = df.withColumn("lat", parse_coord("latitude_gc")).withColumn("lon", parse_coord("longitude_gc"))
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "idsbr", "lat", "lon", "nama_usaha", "gc_username", FLAG_COLUMN)


def recap_listing(flagged: DataFrame, kab: str = ALL, user: str = ALL) -> DataFrame:
    """The review listing of anomalies, optionally by district name and officer."""
    return filter_facets(anomalies(flagged), kab=kab, user=user).select(
        "nmkab", "nmkec", "nmdesa", "idsbr", "latitude_gc", "longitude_gc", "gc_username", FLAG_COLUMN)
