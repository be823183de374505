"""Pairs of nearby points with equal keys, found through neighbouring cubes.

Points become points of a sphere in space, where neither the date line nor the
poles are special, and are placed in cubes. A point also goes to those of the
adjacent cubes that lie within ``radius_m`` of it. Cubes are four times as wide
as that, so most points stay in their own; each point only meets the points
there that share its key, and the exact great-circle distance decides.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titikcek.functions.geo import haversine_m
from titikcek.schema import EARTH_RADIUS_M


def chord(radius_m: float) -> float:
    """Straight distance, in earth radii, of two points ``radius_m`` apart on the ground."""
    return 2 * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def in_space(lon: str, lat: str) -> dict[str, Column]:
    """``x``, ``y``, ``z`` of a position on the unit sphere."""
    a, b = F.radians(lon), F.radians(lat)
    return {"x": F.cos(b) * F.cos(a), "y": F.cos(b) * F.sin(a), "z": F.sin(b)}


def cube_of(side: float) -> dict[str, Column]:
    """``cx``, ``cy``, ``cz``: the cube, ``side`` wide, that holds ``x``, ``y``, ``z``."""
    return {f"c{n}": F.floor(F.col(n) / side) for n in "xyz"}


def half_of_shifts(steps: int) -> list[tuple[int, ...]]:
    """Half of the cubes up to ``steps`` around a cube: the other half meets it from its own side."""
    return [s for s in itertools.product(range(-steps, steps + 1), repeat=3) if s > (0, 0, 0)]


def shift_cubes(points: DataFrame, shifts: list[tuple[int, ...]], side: float, reach: float | None = None) -> DataFrame:
    """Each row once for each cube at ``shifts`` from its own, told by the column ``own``.

    Cubes that do not touch the sphere are left out, and with ``reach`` those farther than that from ``x``, ``y``, ``z``.
    """
    all_shifts = F.array(*(F.struct(*(F.lit(d).alias(n) for d, n in zip(s, "xyz", strict=True))) for s in shifts))
    p = points.withColumn("s", F.explode(all_shifts)).withColumn("own", F.expr("s.x = 0 AND s.y = 0 AND s.z = 0"))
    p = p.withColumns({f"c{n}": F.col(f"c{n}") + F.col(f"s.{n}") for n in "xyz"}).drop("s")
    low, high = {n: F.col(f"c{n}") * side for n in "xyz"}, {n: (F.col(f"c{n}") + 1) * side for n in "xyz"}

    def squares(parts: list[Column]) -> Column:
        return parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2]

    nearest = squares([F.greatest(low[n], -high[n], F.lit(0.0)) for n in "xyz"])
    farthest = squares([F.greatest(high[n], -low[n]) for n in "xyz"])
    keep = (nearest <= 1 + 1e-9) & (farthest >= 1 - 1e-9)
    if reach is not None:
        keep &= squares([F.greatest(low[n] - F.col(n), F.col(n) - high[n], F.lit(0.0)) for n in "xyz"]) <= reach * reach
    return p.where(F.col("own") | keep)


def points_in_cubes(points: DataFrame, radius_m: float, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Each point in its own cube and in those of half the adjacent ones that lie within ``radius_m`` of it."""
    reach = chord(radius_m) * 1.001 + 1e-12
    side = 4 * reach
    placed = points.withColumns(in_space(lon, lat)).withColumns(cube_of(side))
    return shift_cubes(placed, [(0, 0, 0), *half_of_shifts(1)], side, reach)


def near_pairs(points: DataFrame, key: str, id_col: str, radius_m: float, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Pairs ``(id_a < id_b)`` with equal ``key`` and points within ``radius_m``; min distance per pair.

    An id may have several points. Rows with a null do not count.
    """
    p = points.select(F.col(id_col).alias("id"), F.col(key).alias("key"), F.col(lon).alias("lon"), F.col(lat).alias("lat")).dropna().distinct()
    placed = points_in_cubes(p, radius_m)
    a = placed.select(
        F.col("id").alias("ia"), "key", F.col("lon").alias("xa"), F.col("lat").alias("ya"), F.col("own").alias("same"), "cx", "cy", "cz")
    b = placed.where("own").select(F.col("id").alias("ib"), "key", F.col("lon").alias("xb"), F.col("lat").alias("yb"), "cx", "cy", "cz")
    j = a.join(b, ["key", "cx", "cy", "cz"]).where("IF(same, ia < ib, ia <> ib)")
    j = j.withColumn("d", haversine_m(F.col("xa"), F.col("ya"), F.col("xb"), F.col("yb"))).where(F.col("d") <= radius_m)
    return j.groupBy(F.least("ia", "ib").alias(f"{id_col}_a"), F.greatest("ia", "ib").alias(f"{id_col}_b")).agg(
        F.min("key").alias(key), F.min("d").alias("min_distance_m"))
