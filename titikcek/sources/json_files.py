"""Reader for JSON files of any size that hold one array of objects.

A file is either an array of objects itself, or an object with such an array inside, like the
``features`` of a GeoJSON FeatureCollection. Spark gives such a file to one
task as a whole. Here its blocks are read by many tasks, wherever
the blocks happen to begin:

1. Spark's text reader cuts the file at closing braces. Each block is summarised without knowing what comes before it: how
   far the nesting goes up or down, and how many objects end at each level, both for a block that begins inside a string and
   for one that does not;
2. running sums over the blocks of a file tell how each block really begins. There is one short row for each
   block, so these rows are broadcast;
3. the blocks are read again and cut into objects. Those that lie across a border of two blocks are put together from their pieces.

A file that ends too early, closes too much, or has something other than commas between its objects stops the job.
Files are plain UTF-8 text; compressed ones have no blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARRAY = 1
ARRAY_IN_OBJECT = 2

_STEP = np.zeros(256, np.int8)
_STEP[[123, 91]] = 1
_STEP[[125, 93]] = -1
_BATCH_BYTES = 1 << 20
_SPACES = b" \t\r\n"


class BrokenJsonError(ValueError):
    """A file is not one valid JSON array, or not one object that holds such an array."""


def _steps(raw: np.ndarray, in_string: bool) -> tuple[np.ndarray, bool]:
    """Change of nesting at each byte, and whether the text ends inside a string."""
    at = np.arange(len(raw))
    plain = np.maximum.accumulate(np.where(raw != 92, at, -1))
    slashes = np.concatenate([[0], at[:-1] - plain[:-1]])  # backslashes right before each byte
    quotes = np.cumsum((raw == 34) & (slashes % 2 == 0)) + in_string
    return np.where(quotes % 2 == 0, _STEP[raw], 0), bool(quotes[-1] % 2)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """Runs of text of one block, each with the other columns of its rows; every row ends with the brace at which it was cut."""
    for batch in batches:
        marks, values = batch.drop_columns(["value"]), batch["value"]
        blocks = list(zip(marks["path"].to_pylist(), marks["block"].to_pylist(), strict=True))
        first, size = 0, 0
        for k, value in enumerate(values):
            size += len(value.as_buffer())
            if size > _BATCH_BYTES or k + 1 == len(blocks) or blocks[k] != blocks[k + 1]:
                yield marks.slice(first, 1).to_pylist()[0], b"}".join([*(v.as_py() for v in values.slice(first, k + 1 - first)), b""])
                first, size = k + 1, 0


def _text_blocks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    source = spark.read.option("lineSep", "}").option("recursiveFileLookup", "true").text(paths)
    return source.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("size"),
                         F.col("value").cast("binary").alias("value"))


_SUMMARY = pa.schema([("path", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("n_bytes", pa.int64()), ("flips", pa.bool_()),
                      ("up", pa.list_(pa.int64())), ("ends", pa.list_(pa.map_(pa.int64(), pa.int64())))])


def _summaries(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its bytes, whether it changes from inside to outside of strings, and for a start outside and inside of a string,
    the change of nesting and the number of objects that end at each level below or above the start."""
    now: dict = {}

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([now | {"flips": now["in"][0], "up": now["up"], "ends": [list(e.items()) for e in now["ends"]]}], _SUMMARY)

    for mark, text in _chunks(blocks):
        if (mark["path"], mark["block"]) != (now.get("path"), now.get("block")):
            if now:
                yield row()
            now = {k: mark[k] for k in ("path", "block", "size")} | {"n_bytes": 0, "in": [False, True], "up": [0, 0], "ends": [Counter(), Counter()]}
        raw = np.frombuffer(text, np.uint8)
        now["n_bytes"] += len(raw)
        for k in (0, 1):
            steps, now["in"][k] = _steps(raw, now["in"][k])
            level = np.cumsum(steps, dtype=np.int64) + now["up"][k]
            now["ends"][k].update(level[(steps == -1) & (raw == 125)].tolist())
            now["up"][k] = int(level[-1])
    if now:
        yield row()


def first_characters(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, first``: the first character of each file that is no white space, null if there is none."""
    value = F.regexp_extract(F.concat(F.substring(F.col("value").cast("string"), 1, 4096), F.lit("}")), r"^\s*(\S)", 1)
    text = _text_blocks(spark, paths).select("path", value.alias("value"), F.struct("block", F.monotonically_increasing_id().alias("row")).alias("place"))
    return text.groupBy("path").agg(F.expr("min_by(value, place) FILTER (WHERE value <> '')").alias("first"))


def _starts(blocks: DataFrame, inside: int) -> DataFrame:
    """How each block begins: in a string or not, its level of nesting, and the number of objects that have ended at the level of the records."""
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    own = F.col("in_string").cast("int")
    state = blocks.withColumn("in_string", F.coalesce(F.sum(F.col("flips").cast("int")).over(before), F.lit(0)) % 2 == 1)
    state = state.withColumn("up", F.get("up", own)).withColumn("level", F.coalesce(F.sum("up").over(before), F.lit(0)))
    ended = F.coalesce(F.try_element_at(F.get("ends", own), F.lit(inside) - F.col("level")), F.lit(0))
    state = state.withColumn("number", F.coalesce(F.sum(ended).over(before), F.lit(0)))
    # The last piece of a file was given a closing brace, too; without one in the file there is a byte too many.
    extra = F.sum("n_bytes").over(whole) - F.col("size")
    final = F.sum("up").over(whole) + F.when(F.sum(F.col("flips").cast("int")).over(whole) % 2 == 0, extra).otherwise(1)
    return state.withColumn("final", final).select("path", "block", "in_string", "level", "number", "final")


def _cut(text: bytes, level: int, in_string: bool, inside: int) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Where objects at the level of the records begin (-1: before this text) and end, the level at the end of the text, and whether it ends in a string."""
    raw = np.frombuffer(text, np.uint8)
    steps, in_string = _steps(raw, in_string)
    levels = np.cumsum(steps, dtype=np.int64) + level
    ends = np.flatnonzero((levels == inside) & (steps == -1) & (raw == 125)) + 1
    begins = np.flatnonzero((levels == inside + 1) & (steps == 1) & (raw == 123))
    place = np.searchsorted(begins, ends) - 1
    return np.where(place >= 0, begins[place] if len(begins) else -1, -1), ends, int(levels[-1]) if len(levels) else level, in_string


def _record(path: str, number: int, piece: bytes, begin: int, inside: int) -> bytes | None:
    """The object at the end of a piece of text; None if it is no element of an array."""
    before = piece[:begin].strip(_SPACES)
    if inside == ARRAY and before != (b"," if number else b"["):
        raise BrokenJsonError(f"{path}: {before[:80]!r} before object {number} of the array")
    return None if before[-1:] == b":" else piece[begin:]


def read_objects(spark: SparkSession, paths: str | list[str], inside: int = ARRAY) -> DataFrame:
    """``path, number, body``: every object of the files' arrays, as its JSON text, with its place in the file (ascending, with gaps).

    ``inside`` says where the array is: ``ARRAY`` for files that are one array, ``ARRAY_IN_OBJECT`` for objects that hold
    one or several. A file without valid nesting or with other elements than objects raises :class:`BrokenJsonError`. The
    text of an object is cut out, not checked.
    """
    text = _text_blocks(spark, paths)
    blocks = text.mapInArrow(_summaries, "path string, block long, size long, n_bytes long, flips boolean, up array<long>, ends array<map<long, long>>")
    text = text.join(F.broadcast(_starts(blocks, inside)), ["path", "block"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            path, number, block, body = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(path, pa.string()), pa.array(number, pa.int64()), pa.array(block, pa.int64()), pa.array(body, pa.large_binary()).cast(pa.binary())],
                                              ["path", "number", "part", "body"])

        key, rest, whole, level, in_string, number = None, [], True, 0, False, 0
        for mark, piece in _chunks(batches):
            found = []
            if key != (mark["path"], mark["block"]):
                if rest:
                    found.append((key[0], number, key[1], b"".join(rest)))
                key, rest, whole = (mark["path"], mark["block"]), [], mark["block"] == 0
                level, in_string, number = mark["level"], mark["in_string"], mark["number"]
                if mark["final"] is None:
                    raise RuntimeError(f"{mark['path']}: the file was cut into other blocks on second reading; it must not change meanwhile")
                if mark["final"]:
                    raise BrokenJsonError(f"{mark['path']}: the file ends inside a string or an array, or closes more than it opened")
            begins, ends, level, in_string = _cut(piece, level, in_string, inside)
            last = 0
            for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
                text, begin = piece[last:end], begin - last
                if rest:
                    text = b"".join([*rest, text])
                    begin = int(_cut(text, inside if number else 0, False, inside)[0][0]) if whole else -1
                if whole:
                    body = _record(key[0], number, text, begin, inside)
                    if body is not None:
                        found.append((key[0], number, None, body))
                else:  # it began in an earlier block
                    found.append((key[0], number, key[1], text))
                rest, whole, number, last = [], True, number + 1, end
            if last < len(piece):
                rest.append(piece[last:])
            if found:
                yield rows(found)
        if rest:
            yield rows([(key[0], number, key[1], b"".join(rest))])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                piece = b"".join(p["body"] for p in sorted(row["pieces"], key=lambda p: p["part"]))
                begins, ends, _, _ = _cut(piece, inside if row["number"] else 0, False, inside)
                if len(ends):
                    body = _record(row["path"], row["number"], piece[:ends[0]], int(begins[0]), inside)
                    if body is not None:
                        found.append({"path": row["path"], "number": row["number"], "body": body.decode()})
                elif inside == ARRAY and b"".join(piece.rstrip(b"}" + _SPACES).split()) != (b"]" if row["number"] else b"[]"):
                    raise BrokenJsonError(f"{row['path']}: {piece[:80]!r} after the last object of the array")
            yield pa.RecordBatch.from_pylist(found, pa.schema([("path", pa.string()), ("number", pa.int64()), ("body", pa.string())]))

    pieces = text.mapInArrow(cut, "path string, number long, part long, body binary")
    # Said twice, since Spark may check later conditions on ``body`` before it has dropped the other rows.
    whole = pieces.where("part IS NULL").select("path", "number", F.when(F.col("part").isNull(), F.col("body").cast("string")).alias("body"))
    parts = pieces.where("part IS NOT NULL").groupBy("path", "number").agg(F.collect_list(F.struct("part", "body")).alias("pieces"))
    return whole.unionByName(parts.mapInArrow(joined, "path string, number long, body string"))
