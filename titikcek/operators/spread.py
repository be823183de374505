"""The largest distance between any two positions of a group, without comparing all pairs.

Positions become points of a unit sphere in space, where the straight distance grows with the distance over ground
and neither the date line nor the poles are special. A group of few positions is compared as a whole. In a
larger one, cubes stand for the positions in them: one position of each is compared with those of the others. A cube whose
farthest partner is nearer than the farthest pair found, even with the size of both cubes added, can't hold an end of
the farthest pair, and its positions drop out. Those that stay are looked at again with smaller cubes, until few are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titikcek.schema import EARTH_RADIUS_M
from titikcek.session import shared_dir

#: Positions up to which all pairs of a group are compared.
FEW = 2048
#: Cubes along the longest side of a group at first, and how much smaller they become from step to step.
CUBES = 32
SHRINK = 4

_BLOCK = 1 << 20


def _on_sphere(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _farthest(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the squared straight distance to the farthest other one, and which one that is."""
    far, partner = np.zeros(len(points)), np.zeros(len(points), np.int64)
    step = max(1, _BLOCK // max(1, len(points)))
    for k in range(0, len(points), step):
        squares = sum((points[k:k + step, axis, None] - points[:, axis]) ** 2 for axis in range(3))
        partner[k:k + step] = squares.argmax(axis=1)
        far[k:k + step] = squares.max(axis=1)
    return far, partner


def spread_m(lon: np.ndarray, lat: np.ndarray) -> float:
    """Largest great-circle distance in metres between any two positions; 0 for a single one."""
    far, partner = _farthest(_on_sphere(lon, lat))
    a = int(far.argmax())
    b = int(partner[a])
    (x1, x2), (y1, y2) = np.radians(lon[[a, b]]), np.radians(lat[[a, b]])
    h = np.sin((y2 - y1) / 2) ** 2 + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    return float(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(min(1.0, h))))


def _lists(column: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    for k in range(len(column)):
        own = column[k].values
        yield {f.name: own.field(f.name).to_numpy() for f in own.type}


def _compared(groups: DataFrame, key_type: str) -> DataFrame:
    """``key, max_spread_m`` of groups with all their positions in the list ``own``."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([spread_m(p["lon"], p["lat"]) for p in _lists(batch["own"])], pa.float64())], ["key", "max_spread_m"])

    return groups.groupBy("key").agg(F.collect_list(F.struct("lon", "lat")).alias("own")).mapInArrow(compared, f"key {key_type}, max_spread_m double")


def _kept_cubes(cubes: DataFrame, key_type: str) -> DataFrame:
    """``key, x, y, z`` of the cubes that may hold an end of their group's farthest pair."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, own in enumerate(_lists(batch["own"])):
                far = np.sqrt(_farthest(_on_sphere(own["lon"], own["lat"]))[0])
                may = pa.array(np.flatnonzero(far + 2 * 3**0.5 * batch["side"][k].as_py() + 1e-12 >= far.max()))
                yield pa.RecordBatch.from_arrays([pa.repeat(batch["key"][k], len(may)), *(pa.array(own[c]).take(may) for c in "xyz")], ["key", "x", "y", "z"])

    lists = cubes.groupBy("key", "side").agg(F.collect_list(F.struct("x", "y", "z", "at.lon", "at.lat")).alias("own"))
    return lists.mapInArrow(kept, f"key {key_type}, x long, y long, z long")


def largest_spread(positions: DataFrame, key: str, few: int = FEW) -> DataFrame:
    """``key, point_count, max_spread_m`` for each key of ``positions`` (``key``, ``lon``, ``lat`` in degrees).

    ``point_count`` is the number of different positions. Distances are great-circle distances in metres, exact up to rounding. Rows with
    a null do not count, and a key without others does not appear.
    """
    shared_dir(positions.sparkSession)
    key_type = positions.schema[key].dataType.simpleString()
    lon, lat = F.radians("lon"), F.radians("lat")
    # Adding 0 turns -0 into 0.
    left = positions.select(F.col(key).alias("key"), (F.col("lon") + 0.0).alias("lon"), (F.col("lat") + 0.0).alias("lat")).dropna().distinct()
    left = left.withColumns({"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)})
    size = F.greatest(*(F.max(p) - F.min(p) for p in ("px", "py", "pz")))
    groups = left.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (size / CUBES).alias("side")).checkpoint()
    found = [_compared(left.join(groups.where(F.col("n") <= few).select("key"), "key"), key_type)]
    large, side = groups.where(F.col("n") > few), F.col("side")
    left = left.join(large.select("key", "side"), "key").checkpoint()
    while not left.isEmpty():
        left = left.withColumns({a: F.floor(F.col(f"p{a}") / side) for a in "xyz"})
        cubes = left.groupBy("key", "side", "x", "y", "z").agg(F.min(F.struct("lon", "lat")).alias("at"), F.count(F.lit(1)).alias("n"))
        left = left.join(_kept_cubes(cubes, key_type), ["key", "x", "y", "z"], "left_semi").drop("x", "y", "z").checkpoint()
        # A group is done when few positions are left, or when cubes are so small that they could tell all positions apart.
        sizes = left.groupBy("key").agg(((F.count(F.lit(1)) <= few) | (F.first("side") < 1e-9)).alias("done"))
        left = left.join(sizes, "key")
        found.append(_compared(left.where("done"), key_type))
        left = left.where("NOT done").drop("done").withColumn("side", side / SHRINK).checkpoint()
    spreads = found[0]
    for more in found[1:]:
        spreads = spreads.unionByName(more)
    return groups.join(spreads, "key").select(F.col("key").alias(key), F.col("n").alias("point_count"), "max_spread_m")
