"""Businesses recorded more than once: near-duplicate pairs and linked groups."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titikcek.functions.coords import in_lat_range, in_lon_range, parse_coord
from titikcek.operators.graph import connected_components
from titikcek.operators.proximity import near_pairs
from titikcek.plans.pipeline import register
from titikcek.session import shared_dir

NEAR_DUPLICATE_M = 50.0


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Business name in NFKC form, upper case, white space runs collapsed and trimmed; empty -> null."""
    def one(s):
        if s is None:
            return None
        k = " ".join(unicodedata.normalize("NFKC", s).upper().split())
        return k or None
    return names.map(one)


def near_duplicate_businesses(spark: SparkSession, data_dir: str, radius_m: float = NEAR_DUPLICATE_M) -> DataFrame:
    """Different businesses with the same normalised name and ground-check points within ``radius_m``."""
    reg = register(spark, data_dir).where(F.col("idsbr").isNotNull() & F.col("nama_usaha").isNotNull())
    pts = reg.select("idsbr", name_key("nama_usaha").alias("name_key"),
                     parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"))
    pts = pts.where(F.col("name_key").isNotNull() & in_lon_range("lon") & in_lat_range("lat"))
    return near_pairs(pts, "name_key", "idsbr", radius_m).select("idsbr_a", "idsbr_b", "name_key", "min_distance_m")


def business_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ids linked by a shared company id or a near-duplicate pair.

    A shared company id links each of its businesses to the smallest one (a
    star, not every pair); the groups are connected components.
    """
    reg = register(spark, data_dir).where(F.col("idsbr").isNotNull())
    company = reg.where(F.col("perusahaan_id").isNotNull() & (F.col("perusahaan_id") != "")).select("perusahaan_id", "idsbr")
    hub = company.groupBy("perusahaan_id").agg(F.min("idsbr").alias("hub"))
    star = company.join(hub, "perusahaan_id").select(F.col("idsbr").alias("src"), F.col("hub").alias("dst"))
    near = near_duplicate_businesses(spark, data_dir).select(F.col("idsbr_a").alias("src"), F.col("idsbr_b").alias("dst"))
    shared_dir(spark)
    # The search reads its links more than once.
    comps = connected_components(star.unionByName(near).checkpoint())
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("idsbr"), F.col("component").alias("group_id"), "group_size")
