"""Pairs of areas that overlap or share a stretch of border.

Only names and bounding boxes meet on the grid: two areas are compared in the
one cell that holds the lower left corner of what their boxes have in common,
so each pair comes up once however many cells the areas cover. The edges are
joined to the remaining pairs afterwards.

The common area is measured in vertical strips between all vertices and edge
crossings. No edges cross inside a strip, so its covered length grows evenly
and the length at its middle gives the exact area. A position belongs to an area if it
lies in any of its parts, and to a part by the even-odd rule, which leaves out holes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titikcek.operators.spatial import DEFAULT_CELL_DEG, feature_cells
from titikcek.sources.boundaries import with_geometry

#: Square degrees (about a hundredth of a square metre) up to which a common area is a rounding error.
LEAST_AREA = 1e-12

_BLOCK = 1 << 20
# All edges of an area in one list of numbers: part, x1, y1, x2, y2 of the first edge, then of the next.
EDGE_NUMBERS = """flatten(flatten(transform(part_edges, (part, i) -> transform(part, e ->
    array(cast(i as double), e.x1, e.y1, e.x2, e.y2)))))"""


def _blocks(rows: int, columns: int) -> Iterator[slice]:
    step = max(1, _BLOCK // max(1, columns))
    return (slice(k, k + step) for k in range(0, rows, step))


def _crossings(x1, y1, x2, slope) -> np.ndarray:
    """Longitudes at which any two of the edges cross."""
    found = [np.zeros(0)]
    for b in _blocks(len(x1), len(x1)):
        steeper = slope[b, None] - slope
        with np.errstate(divide="ignore", invalid="ignore"):
            x = (y1 - slope * x1 - (y1[b] - slope[b] * x1[b])[:, None]) / steeper
        inside = (steeper != 0) & (x > np.maximum(x1[b, None], x1)) & (x < np.minimum(x2[b, None], x2))
        found.append(x[inside])
    return np.concatenate(found)


def common_area(a: np.ndarray, b: np.ndarray) -> float:
    """Area covered by both of two areas, each given as rows of part, x1, y1, x2, y2."""
    left, right = max(a[:, [1, 3]].min(), b[:, [1, 3]].min()), min(a[:, [1, 3]].max(), b[:, [1, 3]].max())
    edges = np.concatenate([a, b])
    part = np.concatenate([2 * a[:, 0], 2 * b[:, 0] + 1]).astype(np.int64)
    turned = edges[:, 1] > edges[:, 3]
    edges[turned] = edges[turned][:, [0, 3, 4, 1, 2]]
    used = (edges[:, 1] < edges[:, 3]) & (edges[:, 1] < right) & (edges[:, 3] > left)
    (_, x1, y1, x2, y2), part = edges[used].T, part[used]
    slope = (y2 - y1) / (x2 - x1)
    cuts = np.unique(np.concatenate([x1, x2, _crossings(x1, y1, x2, slope), [left, right]]).clip(left, right))
    middles, widths = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    area = 0.0
    for s in _blocks(len(middles), len(x1)):
        strip, edge = np.nonzero((x1 < middles[s, None]) & (x2 > middles[s, None]))
        y = y1[edge] + slope[edge] * (middles[s][strip] - x1[edge])
        # Each part is entered and left in turn, an even number of times in a strip.
        step = np.empty(len(y), np.int64)
        step[np.lexsort((y, part[edge], strip))] = 1 - 2 * (np.arange(len(y)) % 2)
        order = np.lexsort((y, strip))
        strip, edge, y, step = strip[order], edge[order], y[order], step[order]
        second = part[edge] % 2 == 1
        both = (np.cumsum(step * ~second) > 0) & (np.cumsum(step * second) > 0)
        area += float(np.sum((np.diff(y) * widths[s][strip[:-1]])[both[:-1]]))
    return area


def share_border(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether an edge of one area runs along an edge of the other for more than a point."""
    bx, by = b[:, 1], b[:, 2]
    ex, ey = b[:, 3] - bx, b[:, 4] - by
    for s in _blocks(len(a), len(b)):
        ax, ay = a[s, 1, None], a[s, 2, None]
        dx, dy = a[s, 3, None] - ax, a[s, 4, None] - ay
        one_line = (dx * ey == dy * ex) & (dx * (by - ay) == dy * (bx - ax))
        first = dx * (bx - ax) + dy * (by - ay)
        last = first + dx * ex + dy * ey
        if (one_line & (np.minimum(np.maximum(first, last), dx * dx + dy * dy) > np.maximum(np.minimum(first, last), 0))).any():
            return True
    return False


def area_pairs(areas: DataFrame, group: str | None = None, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``a, b, overlap_area, border`` for each pair of areas that overlap or share a stretch of border.

    ``areas`` has a unique ``key`` and ``parts`` and ``part_edges`` with the bounding box, as
    :func:`titikcek.sources.boundaries.with_geometry` gives them. ``a`` is the smaller key.
    With ``group``, only areas with the same value of that column are paired. Areas without edges have no partners.
    """
    usable = areas.where(F.size(F.flatten("part_edges")) > 0)
    boxes = feature_cells(usable.select("key", (F.col(group) if group else F.lit(0)).alias("grp"), "min_lon", "min_lat", "max_lon", "max_lat"), cell_deg)
    x, y = boxes.alias("x"), boxes.alias("y")
    corner = [F.greatest(F.floor(F.col(f"x.{c}") / cell_deg), F.floor(F.col(f"y.{c}") / cell_deg)) for c in ("min_lon", "min_lat")]
    met = x.join(y, (F.col("x._cx") == F.col("y._cx")) & (F.col("x._cy") == F.col("y._cy")) & (F.col("x.grp") == F.col("y.grp"))
                 & (F.col("x.key") < F.col("y.key")) & (F.col("x._cx") == corner[0]) & (F.col("x._cy") == corner[1])
                 & (F.col("x.min_lon") <= F.col("y.max_lon")) & (F.col("y.min_lon") <= F.col("x.max_lon"))
                 & (F.col("x.min_lat") <= F.col("y.max_lat")) & (F.col("y.min_lat") <= F.col("x.max_lat")))
    edges = usable.select("key", F.expr(EDGE_NUMBERS).alias("edges"))
    pairs = met.select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
    pairs = pairs.join(edges.toDF("a", "ea"), "a").join(edges.toDF("b", "eb"), "b").select("a", "b", "ea", "eb")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for a, b in zip(batch["ea"], batch["eb"], strict=True):
                a, b = np.reshape(a, (-1, 5)).copy(), np.reshape(b, (-1, 5)).copy()
                origin = a[0, 1:3].copy()
                for edges in (a, b):
                    edges[:, 1:] -= np.tile(origin, 2)
                found.append((common_area(a, b), share_border(a, b)))
            area, border = zip(*found, strict=True) if found else ((), ())
            out = pd.DataFrame({"a": batch["a"], "b": batch["b"], "overlap_area": np.array(area, float), "border": np.array(border, bool)})
            yield out[(out["overlap_area"] > LEAST_AREA) | out["border"]]

    key = areas.schema["key"].dataType.simpleString()
    return pairs.mapInPandas(measured, f"a {key}, b {key}, overlap_area double, border boolean")


def overlaps(boundaries: DataFrame) -> DataFrame:
    """``idsls_a, idsls_b, overlap_area`` in square degrees for each two ids whose areas overlap.

    Rows without id or geometry are left out; several rows with one id count as one area.
    """
    rows = with_geometry(boundaries.where("idsls IS NOT NULL AND geometry IS NOT NULL").select("idsls", "geometry").distinct())
    areas = rows.groupBy(F.col("idsls").alias("key")).agg(
        F.flatten(F.collect_list("part_edges")).alias("part_edges"), F.min("min_lon").alias("min_lon"), F.min("min_lat").alias("min_lat"),
        F.max("max_lon").alias("max_lon"), F.max("max_lat").alias("max_lat"))
    return area_pairs(areas).where(F.col("overlap_area") > LEAST_AREA).select(
        F.col("a").alias("idsls_a"), F.col("b").alias("idsls_b"), "overlap_area")
