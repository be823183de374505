"""Union of areas: one outline for all areas with the same code.

All edges of a code's areas are cut where they meet. A piece of an edge belongs to the outline if covered
land lies on one side of it only. These pieces are joined to rings, with the land on
their left: at a corner where several rings meet, each turns so that it stays with its own
land, so pieces of land that touch only in a point remain apart.

A task dissolves one code at a time. It holds the outlines of that code's areas, which are of the order of its
result; dissolving level by level (villages, then subdistricts from villages, and so on) keeps them few.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titikcek.operators.borders import EDGE_NUMBERS

#: Decimals of a degree that positions are rounded to: a tenth of a millimetre.
DECIMALS = 9

_NEAR = 2 * 10.0**-DECIMALS
_BLOCK = 1 << 20
_SHEAR = 0.37139  # leans all edges a little, so that hardly any is upright


def _near_blocks(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of intervals, and all other intervals that may overlap them."""
    order, first = np.argsort(low), 0
    while first < len(order):
        size = min(256, len(order) - first)
        while True:
            own = order[first:first + size]
            others = np.flatnonzero((other_low <= high[own].max()) & (other_high >= low[own[0]]))
            if size == 1 or size * len(others) <= _BLOCK:
                break
            size = max(1, size // 4)
        yield own, others
        first += size


def _cut_edges(x1, y1, x2, y2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (edge, longitude, latitude) where edges meet others or end."""
    dx, dy = x2 - x1, y2 - y1
    length = np.hypot(dx, dy)
    edges, xs, ys = [np.arange(len(x1))] * 2, [x1, x2], [y1, y2]
    low, high = np.minimum(x1, x2) - _NEAR, np.maximum(x1, x2) + _NEAR
    for i, j in _near_blocks(low, high, low, high):
        away = lambda k, x, y: (dx[k] * (y - y1[k]) - dy[k] * (x - x1[k])) / length[k]  # distance from the line of edge k
        i_, j_ = i[:, None], j[None, :]
        starts, ends = away(i_, x1[j_], y1[j_]), away(i_, x2[j_], y2[j_])
        for off, x, y in ((starts, x1, y1), (ends, x2, y2)):
            along = (dx[i_] * (x[j_] - x1[i_]) + dy[i_] * (y[j_] - y1[i_])) / length[i_]
            a, b = np.nonzero((np.abs(off) <= _NEAR) & (along > _NEAR) & (along < length[i_] - _NEAR))
            edges.append(i[a]), xs.append(x[j[b]]), ys.append(y[j[b]])
        crossed = (starts * ends < 0) & (np.minimum(np.abs(starts), np.abs(ends)) > _NEAR) & (i_ < j_)
        a, b = np.nonzero(crossed)
        a, b, share = i[a], j[b], (starts / np.where(crossed, starts - ends, 1))[a, b]
        begin, end = away(b, x1[a], y1[a]), away(b, x2[a], y2[a])
        real = (begin * end < 0) & (np.minimum(np.abs(begin), np.abs(end)) > _NEAR)
        a, b, share = a[real], b[real], share[real]
        for k in (a, b):
            edges.append(k), xs.append(x1[b] + share * dx[b]), ys.append(y1[b] + share * dy[b])
    return np.concatenate(edges), np.round(np.concatenate(xs), DECIMALS), np.round(np.concatenate(ys), DECIMALS)


def _covered(x, y, ends: np.ndarray, piece: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece of an edge, whether land lies right above and right below it.

    ``piece`` and ``shape`` say which shapes have which pieces on their border, sorted by shape.
    """
    x = x + _SHEAR * y
    turned = x[ends[:, 0]] > x[ends[:, 1]]
    ends = np.where(turned[:, None], ends[:, ::-1], ends)
    left, right, base = x[ends[:, 0]], x[ends[:, 1]], y[ends[:, 0]]
    slope = (y[ends[:, 1]] - base) / np.where(right > left, right - left, 1)
    middle, height = (left + right) / 2, (base + y[ends[:, 1]]) / 2
    above, below = np.zeros(len(ends), bool), np.zeros(len(ends), bool)
    for own, near in _near_blocks(middle, middle, left[piece], right[piece]):
        if not len(near):
            continue
        p = piece[near]
        first = np.flatnonzero(np.append(True, shape[near][1:] != shape[near][:-1]))
        m = middle[own][:, None]
        same = p == own[:, None]
        over = (left[p] <= m) & (right[p] > m) & (base[p] + slope[p] * (m - left[p]) > height[own][:, None]) & ~same
        odd = np.add.reduceat(over, first, axis=1, dtype=np.int64) % 2
        above[own] = odd.any(axis=1)
        below[own] = ((odd + np.add.reduceat(same, first, axis=1, dtype=np.int64)) % 2).any(axis=1)
    return np.where(turned, below, above), np.where(turned, above, below)


def _loops(begins: np.ndarray, ends: np.ndarray, x: np.ndarray, y: np.ndarray) -> Iterator[list[int]]:
    """Simple closed chains of the directed pieces, each as its corners."""
    out = begins * 8.0 + np.arctan2(y[ends] - y[begins], x[ends] - x[begins])
    back = ends * 8.0 + np.arctan2(y[begins] - y[ends], x[begins] - x[ends])
    order = np.argsort(out)
    place = np.searchsorted(out[order], back) - 1  # the next piece clockwise from the way back
    group = np.searchsorted(begins[order], ends), np.searchsorted(begins[order], ends, "right")
    following = order[np.where(place < group[0], group[1] - 1, place)].tolist()
    begins, done = begins.tolist(), [False] * len(begins)
    for k in range(len(begins)):
        chain, seen = [], {}
        while not done[k]:
            done[k] = True
            corner = begins[k]
            if corner in seen:  # a ring that touches itself: the part since then is a ring of its own
                first = seen[corner]
                yield chain[first:]
                for c in chain[first:]:
                    del seen[c]
                del chain[first:]
            seen[corner] = len(chain)
            chain.append(corner)
            k = following[k]
        if chain:
            yield chain


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y) / 2)


def _inside(px: float, py: float, ring: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = ring.T, np.roll(ring, -1, axis=0).T
    side = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return bool(np.count_nonzero(((y1 > py) != (y2 > py)) & ((side > 0) == (y2 > y1))) % 2)


def union_outline(edges: np.ndarray) -> tuple[list[list[np.ndarray]], float]:
    """Polygons (outer ring, then holes) of the land that any of some shapes covers, and the length of all rings.

    ``edges`` has rows of shape, x1, y1, x2, y2. A position lies in a shape by the even-odd rule. Outer rings
    run counterclockwise and holes clockwise, without their first position repeated.
    """
    shape = edges[:, 0].astype(np.int64)
    x1, y1, x2, y2 = np.round(edges[:, 1:], DECIMALS).T
    real = (x1 != x2) | (y1 != y2)
    shape, x1, y1, x2, y2 = shape[real], x1[real], y1[real], x2[real], y2[real]
    if not len(shape):
        return [], 0.0
    edge, x, y = _cut_edges(x1, y1, x2, y2)
    along = (x - x1[edge]) * (x2 - x1)[edge] + (y - y1[edge]) * (y2 - y1)[edge]
    corners, corner = np.unique(x + 1j * y, return_inverse=True)
    order = np.lexsort((along, edge))
    edge, corner = edge[order], corner[order]
    step = (edge[1:] == edge[:-1]) & (corner[1:] != corner[:-1])
    ends = np.sort(np.stack([corner[:-1], corner[1:]], axis=1)[step], axis=1)
    ends, piece = np.unique(ends, axis=0, return_inverse=True)
    # A shape that has a piece twice has land on both or on no side of it.
    pairs, times = np.unique(np.stack([shape[edge[:-1][step]], piece.ravel()], axis=1), axis=0, return_counts=True)
    pairs = pairs[times % 2 == 1]
    x, y = corners.real, corners.imag
    above, below = _covered(x, y, ends, pairs[:, 1], pairs[:, 0])
    border = above != below
    ends = np.where(above[:, None], ends, ends[:, ::-1])[border]
    length = float(np.hypot(x[ends[:, 0]] - x[ends[:, 1]], y[ends[:, 0]] - y[ends[:, 1]]).sum())

    outer, holes = [], []
    for chain in _loops(ends[:, 0], ends[:, 1], x, y):
        ring = np.stack([x[chain], y[chain]], axis=1)
        before, after = ring - np.roll(ring, 1, axis=0), np.roll(ring, -1, axis=0) - ring
        ring = ring[before[:, 0] * after[:, 1] != before[:, 1] * after[:, 0]]  # positions on straight edges say nothing
        if len(ring) > 2:
            area = _signed_area(ring)
            (outer if area > 0 else holes).append((abs(area), ring))
    outer.sort(key=lambda found: found[0])
    polygons = [[ring] for _, ring in outer]
    for _, hole in holes:
        px, py = (hole[0] + hole[1]) / 2
        around = next((p for p in polygons if _inside(px, py, p[0])), None)
        if around is not None:
            around.append(hole)
    return polygons, length


def dissolve(areas: DataFrame, code: Column) -> DataFrame:
    """``code, part_count, area_sq_deg, outline_deg, geometry`` for each value of ``code``: the union of its areas.

    ``areas`` has ``part_edges``, as :func:`titikcek.sources.boundaries.with_geometry` gives them. Overlaps and repeated areas count
    once, and land that no area covers stays a hole. ``geometry`` is a GeoJSON MultiPolygon; it is empty if no area has an extent.
    """
    grouped = areas.select(code.alias("code"), F.expr(EDGE_NUMBERS).alias("edges")).distinct().groupBy("code").agg(F.collect_list("edges").alias("edges"))

    def united(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, lists in zip(batch["code"], batch["edges"], strict=True):
                edges, first = [np.zeros((0, 5))], 0.0
                for numbers in lists:
                    numbers = np.reshape(numbers, (-1, 5)).astype(float)
                    if len(numbers):
                        numbers[:, 0] += first
                        first = numbers[:, 0].max() + 1
                        edges.append(numbers)
                polygons, length = union_outline(np.concatenate(edges))
                area = sum(_signed_area(ring) for rings in polygons for ring in rings)
                closed = [[[*ring.tolist(), ring[0].tolist()] for ring in rings] for rings in polygons]
                rows.append((own, len(polygons), float(area), length, json.dumps({"type": "MultiPolygon", "coordinates": closed}, separators=(",", ":"))))
            yield pd.DataFrame(rows, columns=["code", "part_count", "area_sq_deg", "outline_deg", "geometry"])

    return grouped.mapInPandas(united, "code string, part_count long, area_sq_deg double, outline_deg double, geometry string")
