"""GeoJSON FeatureCollections of anomaly points.

Each partition writes one complete FeatureCollection (header, features,
footer), so the export is parallel and every output file is valid GeoJSON on
its own; an empty partition writes an empty collection. Properties keep every
column, nulls included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titikcek.functions.coords import make_point
from titikcek.sources.json_files import ARRAY_IN_OBJECT, read_objects

CRS84 = "urn:ogc:def:crs:OGC:1.3:CRS84"
#: Features that are written at a time; they stay Arrow text and never become Python strings.
_LINES = 1000


def _header(name: str) -> str:
    return ('{\n"type": "FeatureCollection",\n"name": "%s",\n'
            '"crs": { "type": "name", "properties": { "name": "%s" } },\n"features": [' % (name, CRS84))


def feature_lines(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One GeoJSON Feature text per row: all columns as properties, a Point geometry."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in df.columns]).alias("properties"),
        make_point(lon, lat).alias("geometry"),
    )
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def _write_lines(lines: DataFrame, path: str, name: str) -> None:
    header = _header(name)

    def wrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Features after the first carry a leading comma, so no look-ahead is needed.
        first = True
        yield pa.RecordBatch.from_arrays([pa.array([header])], ["value"])
        for batch in batches:
            for k in range(0, batch.num_rows, _LINES):
                lines = batch["value"].slice(k, _LINES)
                commas = pa.array([""] * first + [","] * (len(lines) - first))
                yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(commas, lines, "")], ["value"])
                first = False
        yield pa.RecordBatch.from_arrays([pa.array(["]", "}"])], ["value"])

    wrapped = lines.mapInArrow(wrap, "value string")
    wrapped.write.mode("overwrite").text(path)


def write_feature_collection(df: DataFrame, path: str, name: str, lon: str = "lon", lat: str = "lat") -> None:
    """Write ``df`` as FeatureCollection files named ``name`` (one per partition) under ``path``."""
    _write_lines(feature_lines(df, lon, lat), path, name)


def write_areas(df: DataFrame, path: str, name: str, geometry: str = "geometry") -> None:
    """Write ``df`` as one FeatureCollection file under ``path``; ``geometry`` has GeoJSON text, all other columns are properties.

    One task writes the file, a row at a time, so its size is no matter of memory.
    """
    properties = F.to_json(F.struct(*(c for c in df.columns if c != geometry)), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'), F.coalesce(F.col(geometry), F.lit("null")), F.lit("}"))
    _write_lines(df.select(feature.alias("value")).repartition(1), path, name)


def read_feature_collection(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """Rows of Point FeatureCollection files: the properties plus ``lon``, ``lat`` from the geometry.

    A file may have any size and layout; many tasks read it.
    """
    feature = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", properties),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        ])),
    ])
    objects = read_objects(spark, path, ARRAY_IN_OBJECT)
    f = objects.select(F.from_json("body", feature, {"mode": "FAILFAST"}).alias("f")).where("f.type = 'Feature'")
    return f.select("f.properties.*",
                    F.get("f.geometry.coordinates", F.lit(0)).alias("lon"),
                    F.get("f.geometry.coordinates", F.lit(1)).alias("lat"))
