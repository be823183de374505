"""Usable positions for surveyed businesses whose ground-check point lies outside the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.coords import parse_coord
from titikcek.functions.text import WHITESPACE_CLASS
from titikcek.operators.spatial import prepare_features, spatial_join_within
from titikcek.operators.validation import is_checkable
from titikcek.plans.pipeline import boundaries, register
from titikcek.plans.submissions import latest_per_business, submissions
from titikcek.schema import REGISTER_COLUMNS
from titikcek.session import job_dir, table_path
from titikcek.sinks.tables import stage


def _on_map(points: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct ``lon, lat`` of the points that lie strictly inside some feature."""
    return spatial_join_within(points.select("lon", "lat").distinct(), features, how="inner", feature_cols=["inside"]).select("lon", "lat").distinct()


def propose_positions(rows: DataFrame, latest: DataFrame, features: DataFrame) -> DataFrame:
    """The first usable position for each checkable row whose own point is unreadable or off the map.

    ``rows`` are register rows with a unique ``row``. Tried in this order: the typed texts without outer white space, the same
    with longitude and latitude exchanged, the latest submission of the business, and the registered position. Only rows
    that fail the check meet the candidates. Columns: ``row, idsbr``, the typed texts, ``source`` (``none`` without any), ``lon, lat`` and their texts.
    """
    features = features.withColumn("inside", F.lit(True))
    typed = rows.where(is_checkable()).select(
        "row", "idsbr", "latitude_gc", "longitude_gc", "latitude", "longitude", parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"))
    failing = typed.join(_on_map(typed, features), ["lon", "lat"], "left_anti").drop("lon", "lat")
    sent = latest.select("idsbr", F.col("longitude_gc").alias("sent_lon"), F.col("latitude_gc").alias("sent_lat"))
    trimmed = lambda c: F.regexp_replace(c, rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z", "")
    texts = [("trimmed", trimmed("longitude_gc"), trimmed("latitude_gc")), ("swapped", trimmed("latitude_gc"), trimmed("longitude_gc")),
             ("resubmitted", F.col("sent_lon"), F.col("sent_lat")), ("registered", F.col("longitude"), F.col("latitude"))]
    candidates = F.array(*[F.struct(F.lit(k).alias("rank"), F.lit(name).alias("source"), x.alias("lon_text"), y.alias("lat_text"))
                           for k, (name, x, y) in enumerate(texts)])
    tried = failing.join(sent, "idsbr", "left").select("row", F.inline(candidates)).select(
        "*", parse_coord("lon_text").alias("lon"), parse_coord("lat_text").alias("lat")).where("lon IS NOT NULL AND lat IS NOT NULL")
    best = tried.join(_on_map(tried, features), ["lon", "lat"], "left_semi").groupBy("row").agg(
        F.min(F.struct("rank", "source", "lon", "lat", "lon_text", "lat_text")).alias("best"))
    return failing.join(best, "row", "left").select(
        "row", "idsbr", "latitude_gc", "longitude_gc", F.coalesce("best.source", F.lit("none")).alias("source"),
        "best.lon", "best.lat", "best.lon_text", "best.lat_text")


def repair_positions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the proposals and the register with the proposed positions filled in; returns the proposals.

    The folder gets ``rows`` (the register with row numbers, on which both rest), ``proposals`` and ``register``.
    """
    out_dir = out_dir or job_dir(spark, "repaired_positions", table_path(data_dir, "biz_register"))
    rows = stage(spark, register(spark, data_dir).select("*", F.monotonically_increasing_id().alias("row")), f"{out_dir}/rows")
    found = stage(spark, propose_positions(rows, latest_per_business(submissions(spark, data_dir)), prepare_features(boundaries(spark, data_dir))),
                  f"{out_dir}/proposals")
    filled = rows.join(found.select("row", "lon_text", "lat_text"), "row", "left")
    filled = filled.withColumn("longitude_gc", F.coalesce("lon_text", "longitude_gc")).withColumn("latitude_gc", F.coalesce("lat_text", "latitude_gc"))
    stage(spark, filled.select(*REGISTER_COLUMNS), f"{out_dir}/register")
    return found.select("idsbr", "latitude_gc", "longitude_gc", "source", "lon", "lat")
