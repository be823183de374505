"""Boundary features: GeoJSON geometry text parsed into rings and edges.

A boundary row carries its geometry as GeoJSON text, either a ``Polygon``
(rings) or a ``MultiPolygon`` (parts of rings). Both are normalised to the
MultiPolygon nesting ``parts -> rings -> positions -> [lon, lat]`` so every
later step handles one shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.text import village_id
from titikcek.sources.json_files import ARRAY_IN_OBJECT, read_objects

_POLYGON = "struct<type:string,coordinates:array<array<array<double>>>>"
_MULTI = "struct<type:string,coordinates:array<array<array<array<double>>>>>"
_TYPE = "struct<type:string>"

BOUNDARY_PROPERTIES = ["idsls", "nmprov", "nmkab", "nmkec", "nmdesa"]
_FEATURE = "struct<type:string,properties:map<string,string>,geometry:string>"

PARTS_TYPE = "array<array<array<array<double>>>>"


def read_boundary_file(spark: SparkSession, path: str, properties: list[str] | None = None) -> DataFrame:
    """Boundary rows of GeoJSON FeatureCollection files: some properties as text columns, and ``geometry`` as GeoJSON text.

    A file may have any size and layout; many tasks read it. Missing properties are null, others are left out.
    """
    objects = read_objects(spark, path, ARRAY_IN_OBJECT)
    feature = objects.select(F.from_json("body", _FEATURE, {"mode": "FAILFAST"}).alias("f")).where("f.type = 'Feature'")
    return feature.select(*(F.try_element_at("f.properties", F.lit(c)).alias(c) for c in properties or BOUNDARY_PROPERTIES), "f.geometry")


def geometry_type(geometry: Column) -> Column:
    """``Polygon`` or ``MultiPolygon``; null for missing or other geometry."""
    t = F.from_json(geometry, _TYPE)["type"]
    return F.when(t.isin("Polygon", "MultiPolygon"), t)


def geometry_parts(geometry: Column) -> Column:
    """Geometry text as ``array<part<ring<position>>>``; a Polygon becomes one part."""
    t = geometry_type(geometry)
    return (
        F.when(t == "Polygon", F.array(F.from_json(geometry, _POLYGON)["coordinates"]))
        .when(t == "MultiPolygon", F.from_json(geometry, _MULTI)["coordinates"])
    )


# Edges of every ring of a part, as segments between consecutive positions. The
# segment from the last position back to the first closes an open ring and is
# of zero length for a closed one; zero-length segments are dropped.
_PART_EDGES = """
transform(parts, part -> filter(flatten(transform(filter(part, r -> size(r) >= 2), ring ->
    transform(sequence(0, size(ring) - 1), i -> named_struct(
        'x1', ring[i][0], 'y1', ring[i][1],
        'x2', ring[(i + 1) % size(ring)][0], 'y2', ring[(i + 1) % size(ring)][1])))),
    e -> NOT (e.x1 = e.x2 AND e.y1 = e.y2)))
"""


def with_geometry(boundaries: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """Add ``geom_type``, ``parts``, ``part_edges`` and the bounding box to boundary rows."""
    g = F.col(geometry_col)
    df = boundaries.withColumn("geom_type", geometry_type(g)).withColumn("parts", geometry_parts(g))
    positions = F.flatten(F.flatten(F.col("parts")))
    df = df.withColumn("_pos", positions)
    return (
        df.withColumn("part_edges", F.expr(_PART_EDGES))
        .withColumn("min_lon", F.array_min(F.transform("_pos", lambda p: p[0])))
        .withColumn("max_lon", F.array_max(F.transform("_pos", lambda p: p[0])))
        .withColumn("min_lat", F.array_min(F.transform("_pos", lambda p: p[1])))
        .withColumn("max_lat", F.array_max(F.transform("_pos", lambda p: p[1])))
        .drop("_pos")
    )


def boundary_features(boundaries: DataFrame) -> DataFrame:
    """One row per boundary row with its shape measures (repeats kept)."""
    df = with_geometry(boundaries)
    rings = F.flatten(F.col("parts"))
    return df.select(
        "idsls",
        village_id("idsls").alias("iddesa"),
        "geom_type",
        F.size("parts").cast("int").alias("part_count"),
        F.when(F.col("parts").isNotNull(), F.size(rings)).cast("int").alias("ring_count"),
        F.when(F.col("parts").isNotNull(), F.size(F.flatten(rings))).cast("int").alias("vertex_count"),
        "min_lon", "min_lat", "max_lon", "max_lat",
    ).withColumn("part_count", F.when(F.col("geom_type").isNotNull(), F.col("part_count")))


def ring_area_expr(ring: str) -> str:
    """SQL for the signed shoelace area of a ring held in lambda variable ``ring``."""
    return (
        f"aggregate(sequence(0, size({ring}) - 1), cast(0.0 as double), (acc, i) -> acc + "
        f"({ring}[i][0] * {ring}[(i + 1) % size({ring})][1] - {ring}[(i + 1) % size({ring})][0] * {ring}[i][1])) / 2"
    )


def feature_area() -> Column:
    """Planar area in square degrees: per part, outer ring minus holes, any winding."""
    outer = ring_area_expr("part[0]")
    holes = f"aggregate(slice(part, 2, size(part)), cast(0.0 as double), (a, h) -> a + abs({ring_area_expr('h')}))"
    return F.expr(
        f"aggregate(parts, cast(0.0 as double), (total, part) -> total + "
        f"IF(size(part) = 0, 0.0, abs({outer}) - IF(size(part) > 1, {holes}, 0.0)))"
    )
