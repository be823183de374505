"""Density clustering of points (core points and their connected groups).

A point is *core* when at least ``min_points`` points, itself included, lie
within ``radius_m``; core points within ``radius_m`` of each other are
linked, and clusters are the connected components of those links.

Pairs of neighbours grow with the square of the density, so they are not
listed. Points are placed in cubes so small that all points of a cube are
within ``radius_m`` of each other: a cube of ``min_points`` has core points
only, the core points of a cube are always one cluster, and links are sought
between cubes. Only points of thinly filled cubes count their neighbours.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titikcek.functions.geo import haversine_m
from titikcek.operators.graph import connected_components
from titikcek.operators.proximity import chord, cube_of, half_of_shifts, in_space, shift_cubes
from titikcek.session import shared_dir

_CUBE = ["cx", "cy", "cz"]


def _core_places(places: DataFrame, side: float, reach: float, radius_m: float, min_points: int) -> DataFrame:
    """Places with at least ``min_points`` points within ``radius_m``."""
    filled = places.join(places.groupBy(*_CUBE).agg(F.sum("_n").alias("_mates")), _CUBE).checkpoint()
    around = [s for s in itertools.product(range(-2, 3), repeat=3) if s != (0, 0, 0)]
    thin = shift_cubes(filled.where(F.col("_mates") < min_points), around, side, reach).select(
        F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), *_CUBE)
    met = thin.join(places.select("lon", "lat", "_n", *_CUBE), _CUBE).where(haversine_m("_lon", "_lat", "lon", "lat") <= radius_m)
    others = met.groupBy(F.col("_lon").alias("lon"), F.col("_lat").alias("lat")).agg(F.sum("_n").alias("_others"))
    enough = F.col("_mates") + F.coalesce("_others", F.lit(0)) >= min_points
    return filled.join(others, ["lon", "lat"], "left").where(enough).drop("_mates", "_others")


def _gap(a: str, b: str) -> Column:
    """Square of the distance between the boxes around the places of two cubes."""
    parts = [F.greatest(F.col(f"{b}.low_{n}") - F.col(f"{a}.high_{n}"), F.col(f"{a}.low_{n}") - F.col(f"{b}.high_{n}"), F.lit(0.0)) for n in "xyz"]
    return parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2]


def _cube_clusters(core: DataFrame, side: float, reach: float, radius_m: float) -> DataFrame:
    """``_cube, component`` for every cube with core places; two cubes are linked by any two places within ``radius_m``."""
    # The outermost places of a cube span its box, and are the first to be compared.
    spots = [F.struct(*(F.col(m) for m in order)) for order in ("xyz", "yzx", "zxy")]
    ends = [f(s) for s in spots for f in (F.min, F.max)]
    cubes = core.groupBy("_cube", *_CUBE).agg(*(e.alias(f"_e{i}") for i, e in enumerate(ends)))
    box = [F.col(f"_e{2 * i + j}.{n}").alias(f"{side_name}_{n}") for i, n in enumerate("xyz") for j, side_name in enumerate(("low", "high"))]
    tips = F.array(*(F.struct(*(F.col(f"_e{i}.{n}").alias(n) for n in "xyz")) for i in range(6)))
    cubes = cubes.select(*_CUBE, F.struct("_cube", *box, F.array_distinct(tips).alias("tips")).alias("a")).checkpoint()
    pairs = shift_cubes(cubes, half_of_shifts(2), side).drop("own").join(cubes.withColumnRenamed("a", "b"), _CUBE).where(_gap("a", "b") <= reach * reach)
    sure = (chord(radius_m) * 0.999) ** 2

    def close(p: Column, q: Column) -> Column:
        x, y, z = (p[n] - q[n] for n in "xyz")
        return x * x + y * y + z * z <= sure

    linked = F.exists("a.tips", lambda p: F.exists("b.tips", lambda q: close(p, q)))
    pairs = pairs.select(F.col("a._cube").alias("_a"), F.col("b._cube").alias("_b"), linked.alias("_linked")).checkpoint()
    # Every cube is linked to itself, so isolated ones form clusters of their own.
    own = cubes.select(F.col("a._cube").alias("_a"), F.col("a._cube").alias("_b"))
    first = connected_components(pairs.where("_linked").select("_a", "_b").unionByName(own), "_a", "_b").checkpoint()

    # All places of two cubes are compared only where that may still join two clusters.
    open_pairs = pairs.where("NOT _linked").join(first.select(F.col("node").alias("_a"), F.col("component").alias("_ca")), "_a")
    open_pairs = open_pairs.join(first.select(F.col("node").alias("_b"), F.col("component").alias("_cb")), "_b").where("_ca <> _cb")
    open_pairs = open_pairs.checkpoint()

    def facing(mine: str, other: str) -> DataFrame:
        """Places of the cube ``mine`` that are near the box of the cube ``other``."""
        boxes = cubes.select(F.col("a._cube").alias(other), F.col("a").alias("box"))
        off = [F.greatest(F.col(f"box.low_{n}") - F.col(n), F.col(n) - F.col(f"box.high_{n}"), F.lit(0.0)) for n in "xyz"]
        places = core.select(F.col("_cube").alias(mine), "lon", "lat", *"xyz")
        met = open_pairs.join(boxes, other).join(places, mine)
        return met.where(off[0] * off[0] + off[1] * off[1] + off[2] * off[2] <= reach * reach)

    left = facing("_a", "_b").select("_a", "_b", F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    right = facing("_b", "_a").select("_a", "_b", "_ca", "_cb", "lon", "lat")
    found = left.join(right, ["_a", "_b"]).where(haversine_m("_lon", "_lat", "lon", "lat") <= radius_m).select("_ca", "_cb").distinct().checkpoint()
    every = first.select(F.col("component").alias("_ca"), F.col("component").alias("_cb")).distinct()
    merged = connected_components(found.unionByName(every), "_ca", "_cb").select(F.col("node").alias("_first"), "component")
    return first.select(F.col("node").alias("_cube"), F.col("component").alias("_first")).join(merged, "_first").drop("_first")


def density_clusters(points: DataFrame, id_col: str, radius_m: float, min_points: int,
                     lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Core points with ``cluster_id`` (smallest ``id_col`` among the cluster's core points) and size.

    Points at one position are a single place with their number as its weight, so that a position
    which thousands of points share is compared once. Repeated rows count once.
    """
    shared_dir(points.sparkSession)
    reach = chord(radius_m) * 1.001 + 1e-12
    # The diagonal of a cube is a little shorter than the radius.
    side = max(chord(radius_m) * 0.999 / 3 ** 0.5, 1e-15)
    # Adding 0 turns -0 into 0.
    pts = points.select(id_col, (F.col(lon) + 0.0).alias("lon"), (F.col(lat) + 0.0).alias("lat")).distinct().checkpoint()
    places = pts.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_least"))
    places = places.where("lon IS NOT NULL AND lat IS NOT NULL").withColumns(in_space("lon", "lat")).withColumns(cube_of(side)).checkpoint()
    core = _core_places(places, side, reach, radius_m, min_points).withColumn("_cube", F.concat_ws(" ", *_CUBE)).checkpoint()
    labelled = core.join(_cube_clusters(core, side, reach, radius_m), "_cube").select("lon", "lat", "_n", "_least", "component").checkpoint()
    clusters = labelled.groupBy("component").agg(F.min("_least").alias("cluster_id"), F.sum("_n").alias("cluster_size"))
    named = labelled.join(clusters, "component").select("lon", "lat", "cluster_id", "cluster_size")
    return pts.join(named, ["lon", "lat"]).select(id_col, F.col("lon").alias(lon), F.col("lat").alias(lat), "cluster_id", "cluster_size")
