"""Checks and measures of the boundary map itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.text import WHITESPACE_CLASS
from titikcek.operators import borders
from titikcek.operators.dissolve import dissolve
from titikcek.operators.graph import connected_components
from titikcek.plans.pipeline import boundaries
from titikcek.sinks.geojson import write_areas
from titikcek.sinks.tables import stage
from titikcek.sources import boundaries as B

#: Characters of an area's id that name the village, subdistrict and district it lies in.
OUTLINE_LEVELS = {"desa": 10, "kec": 7, "kab": 4}
_NAMES = ["nmprov", "nmkab", "nmkec", "nmdesa"]


def boundary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.boundary_features(boundaries(spark, data_dir))


def boundary_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per boundary row and problem: missing or malformed id, missing geometry,
    exact copies, unclosed or short rings, names padded with white space."""
    b = boundaries(spark, data_dir)
    cols = b.columns
    distinct = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    geo = B.with_geometry(distinct)
    rings = F.flatten(F.col("parts"))
    pad = f"^[{WHITESPACE_CLASS}]|[{WHITESPACE_CLASS}]$"
    problems = F.array(
        F.when(F.col("idsls").isNull(), F.lit("null_id")),
        F.when(F.col("geometry").isNull(), F.lit("null_geometry")),
        F.when(F.col("idsls").isNotNull() & ~F.col("idsls").rlike(r"^[0-9]{14}\z"), F.lit("bad_id")),
        F.when(F.col("copies") > 1, F.lit("duplicate_feature")),
        F.when(F.exists(rings, lambda r: (F.size(r) > 0) & ((r[0][0] != F.element_at(r, -1)[0]) | (r[0][1] != F.element_at(r, -1)[1]))),
               F.lit("unclosed_ring")),
        F.when(F.exists(rings, lambda r: F.size(r) < 4), F.lit("short_ring")),
        F.when(F.exists(F.array(*[F.col(n) for n in _NAMES]), lambda n: n.rlike(pad)), F.lit("name_spaces")),
    )
    per = geo.select("idsls", "copies", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    # Every copy of a row is listed.
    return per.select("idsls", "problem", "copies",
                      F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_c")).drop("_c")


def polygon_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    b = boundaries(spark, data_dir).where(F.col("geometry").isNotNull() & F.col("idsls").isNotNull()).distinct()
    geo = B.with_geometry(b).withColumn("area", B.feature_area())
    return geo.groupBy(F.substring("idsls", 3, 2).alias("kdkab")).agg(
        F.count(F.lit(1)).alias("feature_count"), F.sum("area").alias("area_sq_deg"))


def boundary_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of features whose areas overlap: points there count for both."""
    return borders.overlaps(boundaries(spark, data_dir))


def district_contiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each district, and the connected pieces that they form.

    Features hang together if they overlap or share a stretch of border; a
    common corner is not enough. A feature without usable geometry is a piece of its own.
    """
    b = boundaries(spark, data_dir).where(F.col("geometry").isNotNull() & F.col("idsls").isNotNull()).distinct()
    keyed = b.select(F.sha2(F.to_json(F.struct(*b.columns)), 256).alias("key"), F.substring("idsls", 3, 2).alias("kdkab"), "geometry")
    links = borders.area_pairs(B.with_geometry(keyed), "kdkab")
    pieces = connected_components(links, "a", "b")
    return keyed.join(pieces, F.col("key") == F.col("node"), "left").groupBy("kdkab").agg(
        F.count(F.lit(1)).alias("feature_count"), F.count_distinct(F.coalesce("component", "key")).alias("piece_count"))


def dissolve_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """One outline for each village, subdistrict and district of a GeoJSON boundary file.

    Returns ``level`` (``desa``, ``kec`` or ``kab``), ``code`` and the measures and geometry of the outline, and writes the outlines
    of each level as a FeatureCollection below ``out_dir``. Features without id or geometry are left out.
    """
    areas = B.with_geometry(B.read_boundary_file(spark, path, ["idsls"]).where("idsls IS NOT NULL AND geometry IS NOT NULL")).select(F.col("idsls").alias("code"), "part_edges")
    found = []
    for level, length in OUTLINE_LEVELS.items():
        outlines = stage(spark, dissolve(areas, F.substring("code", 1, length)), f"{out_dir}/{level}").select(F.lit(level).alias("level"), "*")
        write_areas(outlines, f"{out_dir}/geojson/{level}", level)
        areas = B.with_geometry(outlines)
        found.append(outlines)
    return reduce(DataFrame.unionByName, found)
