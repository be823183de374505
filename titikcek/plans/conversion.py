"""Conversion of raw JSON files to one output per district, with every key kept.

A folder may mix files that hold one JSON array with files of one object per
line; the first character of a file tells which it is. All keys of all files become
columns, whether or not the register has them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.text import extract_kbli
from titikcek.sinks.districts import CODE_COLUMN
from titikcek.sinks.tables import stage, write_stage
from titikcek.sources.json_files import BrokenJsonError, first_characters, read_objects

INDUSTRY_COLUMN = "KBLI"


class _Number(str):
    """A number as it is written in the file."""


def _refused(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _json(value) -> str:
    """Compact JSON text of a parsed value."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def object_values(body: str) -> list[tuple[str, str | None]] | None:
    """Keys and values of one JSON object, sorted by key; None if the text is anything else.

    Strings give their characters and numbers their digits as written; true, false,
    lists and objects give compact JSON, and null gives None. The last value of a repeated key counts.
    """
    try:
        found = json.loads(body, parse_int=_Number, parse_float=_Number, parse_constant=_refused)
        if not isinstance(found, dict):
            return None
        # Half of a surrogate pair is no character of its own.
        clean = lambda text: text.encode("utf-8", "replace").decode()
        return sorted((clean(k), v if v is None else clean(v if isinstance(v, str) else _json(v))) for k, v in found.items())
    except (ValueError, RecursionError):
        return None


def _parsed(texts: DataFrame, strict: bool) -> DataFrame:
    """``path, body, record`` of JSON texts; ``record`` is null if a text is no object, or ``strict`` fails there."""
    kind = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [object_values(body) for body in batch["body"].to_pylist()]
            if strict and None in found:
                k = found.index(None)
                raise BrokenJsonError(f"{batch['path'][k]}: {str(batch['body'][k])[:80]!r} is not valid JSON")
            bodies = pa.array([None if values is not None else text for values, text in zip(found, batch["body"].to_pylist(), strict=True)], pa.string())
            records = pa.array([values and [{"key": k, "value": v} for k, v in values] for values in found], kind)
            yield pa.RecordBatch.from_arrays([batch["path"], bodies, records], ["path", "body", "record"])

    return texts.select("path", "body").mapInArrow(parsed, "path string, body string, record array<struct<key: string, value: string>>")


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, body, record`` for each object of all files under ``folder``, repeats kept.

    A file that begins with ``[`` must be one valid array of objects, else :class:`BrokenJsonError` stops the job. In all other files each
    line should be an object. A line that is not has a null ``record`` and its text in ``body``, which is null otherwise.
    """
    layouts = first_characters(spark, folder).select("path", (F.coalesce("first", F.lit("")) == "[").alias("is_array")).collect()  # as many as Spark lists itself
    arrays, lines = ([unquote(r.path) for r in layouts if r.is_array == kind] for kind in (True, False))
    parts = []
    if arrays:
        parts.append(_parsed(read_objects(spark, arrays), strict=True))
    if lines:
        parts.append(_parsed(spark.read.text(lines).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")), strict=False))
    if not parts:
        return spark.createDataFrame([], "path string, body string, record array<struct<key: string, value: string>>")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _value(key: str) -> Column:
    return F.get(F.filter("record", lambda r: r["key"] == key), 0)["value"]


def _column_names(keys: list[str]) -> dict[str, str]:
    """A column for each key: the key itself, with a number if another column has the same name but for case."""
    taken, names = {INDUSTRY_COLUMN.lower(), CODE_COLUMN}, {}
    for key in keys:
        name, k = key or "_", 2
        while name.lower() in taken:
            name, k = f"{key}_{k}", k + 1
        taken.add(name.lower())
        names[key] = name
    return names


def convert_json_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Convert all JSON files under ``folder`` and return ``path, kdkab, KBLI, record``, one row per object.

    Writes three tables below ``out_dir``: ``records`` (the returned rows), ``malformed`` (the lines that are no
    object, with their file) and ``districts``: one output per exact ``kdkab``, with the keys of all files and the
    industry code as columns. Rows without ``kdkab`` go to the output ``code=none``.
    """
    found = stage(spark, read_json_folder(spark, folder), f"{out_dir}/parsed")
    write_stage(found.where("record IS NULL").select("path", "body"), f"{out_dir}/malformed")
    rows = found.where("record IS NOT NULL").select("path", _value("kdkab").alias("kdkab"), extract_kbli(_value("kegiatan_usaha")).alias(INDUSTRY_COLUMN), "record")
    rows = stage(spark, rows, f"{out_dir}/records")
    keys = sorted(r.key for r in rows.select(F.explode("record.key").alias("key")).distinct().collect())
    wide = rows.withColumn("_values", F.map_from_entries("record")).select(
        *(F.try_element_at("_values", F.lit(key)).alias(name) for key, name in _column_names(keys).items()), INDUSTRY_COLUMN,
        F.coalesce(F.concat(F.lit("kd"), rows["kdkab"]), F.lit("none")).alias(CODE_COLUMN))
    wide.write.mode("overwrite").partitionBy(CODE_COLUMN).parquet(f"{out_dir}/districts")
    return rows
