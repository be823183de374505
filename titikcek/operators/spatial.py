"""Point-in-polygon join on a grid of cells.

Spark has no spatial predicate, so the join is an equi-join on grid cells
followed by an exact test:

1. every boundary feature is cut into the grid cells that it covers. A cell
   wholly inside carries no edges. A cell that edges pass through carries
   those edges only, and what is needed to count the edges farther right
   (see :func:`cover_cells`), so a province with 100,000 edges is not copied to
   each of its cells;
2. every point falls in exactly one cell, so a (point, feature) pair meets at
   most once;
3. ray casting decides containment: per part, the parity of edge crossings
   of a ray towards +longitude (even-odd, so holes fall out), and a
   cross-product test rejects points on any edge.

The cells are broadcast when their measured size is below a limit (the
boundary map of a province or country is small next to the register);
otherwise both sides are shuffled on the cell, with hot cells salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titikcek.functions.text import village_id
from titikcek.session import shared_dir
from titikcek.sources.boundaries import with_geometry

DEFAULT_CELL_DEG = 1.0 / 16.0
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_SALT = 16
# Points farther out than this cannot be given a cell without overflow; no
# boundary in degrees reaches them.
_CELL_LIMIT_DEG = 1.0e6

# Contained: an odd number of crossings in some part and on no edge. The
# crossing rule is half-open in latitude, so a ray through a vertex counts once.
_WITHIN = """
(NOT exists({parts}, p -> exists(p.edges, e ->
    (e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) = 0
    AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
    AND {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))))
AND exists({parts}, p -> (p.above + aggregate(p.steps, 0, (acc, y) -> acc + IF({py} < y, 1, 0)) + aggregate(p.edges, 0, (acc, e) -> acc + IF(
    ((e.y1 > {py}) != (e.y2 > {py}))
    AND (((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) > 0) = (e.y2 > e.y1)),
    1, 0))) % 2 = 1)
"""

# Edges of each part that touch a row of cells.
_ROWS = """
transform(sequence({row_min_lat}, {row_max_lat}), r -> named_struct('row', r, 'parts', transform(part_edges, p -> filter(p, e ->
    {row_low} <= r AND {row_high} >= r))))
"""

# The cells of one row. Of the edges that begin right of a cell, a ray at latitude y crosses those with exactly one end above y.
# So only their ends count: one above the row always does, one within the row for latitudes below it. Ends at the same latitude
# cancel out, which leaves few, since most edges meet the next one.
_CELLS = """
filter(transform(sequence({min_lon}, {max_lon}), c -> named_struct('column', c, 'parts', filter(transform(band.parts, p -> named_struct(
    'edges', filter(p, e -> {left} <= c AND {right} >= c),
    'above', aggregate(p, 0, (acc, e) -> acc + IF({left} > c, IF({end1} > band.row, 1, 0) + IF({end2} > band.row, 1, 0), 0)) % 2,
    'steps', aggregate(
        array_sort(flatten(transform(filter(p, e -> {left} > c AND ({end1} = band.row OR {end2} = band.row)),
                                     e -> filter(array(e.y1, e.y2), y -> {end} = band.row)))),
        cast(array() AS array<double>),
        (acc, y) -> IF(size(acc) > 0 AND element_at(acc, -1) = y, slice(acc, 1, size(acc) - 1), array_append(acc, y))))),
    p -> size(p.edges) > 0 OR p.above = 1))), c -> size(c.parts) > 0)
"""


def cell_of(c: Column, cell_deg: float) -> Column:
    """Grid index of a coordinate; null when missing, not finite or far out."""
    return F.when(c.between(-_CELL_LIMIT_DEG, _CELL_LIMIT_DEG), F.floor(c / F.lit(cell_deg)))


def prepare_features(boundaries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Boundary rows with parsed geometry; rows without usable geometry are dropped.

    Columns: ``idsls``, ``iddesa`` and any ``keep`` columns, plus the
    geometry columns the join needs.
    """
    keep = [c for c in (keep or []) if c not in ("idsls", "iddesa")]
    df = with_geometry(boundaries)
    return df.where(F.col("min_lon").isNotNull() & (F.size(F.flatten("part_edges")) > 0)).select(
        "idsls", village_id("idsls").alias("iddesa"), *keep,
        "part_edges", "min_lon", "min_lat", "max_lon", "max_lat",
    )


def feature_cells(features: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (feature, grid cell touched by its bounding box)."""
    return (
        features
        .withColumn("_cx", F.explode(F.sequence(cell_of(F.col("min_lon"), cell_deg), cell_of(F.col("max_lon"), cell_deg))))
        .withColumn("_cy", F.explode(F.sequence(cell_of(F.col("min_lat"), cell_deg), cell_of(F.col("max_lat"), cell_deg))))
    )


def cover_cells(features: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (feature, grid cell that it covers at least in part), with what the cell needs to tell which points are inside.

    ``cell_parts`` has an entry for each part of the feature that matters in the cell: the ``edges`` that may touch the cell, and as
    ``above`` and ``steps`` the crossings of a ray with all edges right of it. A cell wholly inside has no edges.
    """
    def cell(text: str) -> str:
        return f"floor({text} / {cell_deg!r}D)"

    low, high = "least(e.y1, e.y2)", "greatest(e.y1, e.y2)"
    rows = _ROWS.format(row_min_lat=cell("min_lat"), row_max_lat=cell("max_lat"), row_low=cell(low), row_high=cell(high))
    columns = _CELLS.format(min_lon=cell("min_lon"), max_lon=cell("max_lon"), left=cell("least(e.x1, e.x2)"), right=cell("greatest(e.x1, e.x2)"),
                            end1=cell("e.y1"), end2=cell("e.y2"), end=cell("y"))
    inside = features.where(" AND ".join(f"abs({c}) <= {_CELL_LIMIT_DEG}" for c in ("min_lon", "max_lon", "min_lat", "max_lat")))
    bands = inside.withColumn("band", F.explode(F.expr(rows))).drop("part_edges")
    cells = bands.withColumn("cell", F.explode(F.expr(columns)))
    return cells.select(*(c for c in features.columns if c != "part_edges"), F.col("cell.column").alias("_cx"), F.col("band.row").alias("_cy"),
                        F.col("cell.parts").alias("cell_parts"))


def cover_bytes(features: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> int:
    """Upper estimate of the size of :func:`cover_cells` in bytes, measured on the data."""
    def cells(x1: str, x2: str, y1: str, y2: str) -> str:
        return f"(abs(floor({x1} / {cell_deg!r}D) - floor({x2} / {cell_deg!r}D)) + 1D) * (abs(floor({y1} / {cell_deg!r}D) - floor({y2} / {cell_deg!r}D)) + 1D)"

    edges = f"aggregate(flatten(part_edges), 0D, (acc, e) -> acc + {cells('e.x1', 'e.x2', 'e.y1', 'e.y2')})"
    row = features.agg(F.sum(F.expr(f"240 * {cells('min_lon', 'max_lon', 'min_lat', 'max_lat')} + 64 * {edges}")).alias("b")).first()
    return int(row["b"] or 0)


def spatial_join_within(
    points: DataFrame,
    features: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    how: str = "left",
    feature_cols: list[str] | None = None,
    cell_deg: float = DEFAULT_CELL_DEG,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt: int = DEFAULT_SALT,
) -> DataFrame:
    """Join each point to every feature that strictly contains it.

    ``features`` comes from :func:`prepare_features`. ``how`` is ``left``
    (unmatched points kept with null feature columns) or ``inner``. One row per
    (point row, containing feature row), so overlapping or repeated features
    multiply rows. Output: the point columns plus ``feature_cols`` (default
    ``idsls`` and ``iddesa``).
    """
    feature_cols = feature_cols or ["idsls", "iddesa"]
    cells = cover_cells(features, cell_deg).select(
        *[F.col(c).alias(f"_f_{c}") for c in feature_cols],
        F.col("cell_parts").alias("_f_parts"),
        F.col("min_lon").alias("_f_x0"), F.col("max_lon").alias("_f_x1"),
        F.col("min_lat").alias("_f_y0"), F.col("max_lat").alias("_f_y1"),
        "_cx", "_cy",
    )
    pts = points.withColumn("_px", F.col(lon).cast("double")).withColumn("_py", F.col(lat).cast("double"))
    pts = pts.withColumn("_pcx", cell_of(F.col("_px"), cell_deg)).withColumn("_pcy", cell_of(F.col("_py"), cell_deg))

    small = cover_bytes(features, cell_deg) <= broadcast_bytes
    cond = [pts["_pcx"] == cells["_cx"], pts["_pcy"] == cells["_cy"]]
    if small:
        right = F.broadcast(cells)
    else:
        # Spread each cell over ``salt`` tasks: points pick one salt value from
        # their own content, the feature side is copied once per value.
        pts = pts.withColumn("_salt", F.pmod(F.xxhash64(*points.columns), F.lit(salt)))
        right = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        cond.append(pts["_salt"] == right["_salt"])
    cond_col = cond[0]
    for c in cond[1:]:
        cond_col = cond_col & c
    cond_col = (
        cond_col
        & (pts["_px"] > right["_f_x0"]) & (pts["_px"] < right["_f_x1"])
        & (pts["_py"] > right["_f_y0"]) & (pts["_py"] < right["_f_y1"])
        & F.expr(_WITHIN.format(px="_px", py="_py", parts="_f_parts"))
    )
    joined = pts.join(right, cond_col, how)
    return joined.select(*[pts[c] for c in points.columns], *[F.col(f"_f_{c}").alias(c) for c in feature_cols])


# Widths in degrees of the cells in which nearest edges are sought, each an eighth of the one before.
_SEARCH_CELLS = (64.0, 8.0, 1.0, 1 / 8, 1 / 64)
_CELLS_PER_SIDE = 8
# On the whole globe there are few cells of this width or more.
_COARSE_DEG = 1.0

# Projection parameter of the point on an edge, clamped to the segment.
_T = "greatest(0.0, least(1.0, ((_px - x1) * (x2 - x1) + (_py - y1) * (y2 - y1)) / (pow(x2 - x1, 2) + pow(y2 - y1, 2))))"
_EDGE_DISTANCE = f"sqrt(pow(_px - (x1 + {_T} * (x2 - x1)), 2) + pow(_py - (y1 + {_T} * (y2 - y1)), 2))"
# No point of a cell is nearer to the edge than the first, and none is farther from it than the second.
_LEAST_DISTANCE = """sqrt(
    pow(greatest(0.0, least(x1, x2) - (_cx + 1) * {w}, _cx * {w} - greatest(x1, x2)), 2) +
    pow(greatest(0.0, least(y1, y2) - (_cy + 1) * {w}, _cy * {w} - greatest(y1, y2)), 2))"""
_MOST_DISTANCE = """sqrt(
    pow(greatest(abs(x1 - _cx * {w}), abs(x1 - (_cx + 1) * {w})), 2) +
    pow(greatest(abs(y1 - _cy * {w}), abs(y1 - (_cy + 1) * {w})), 2))"""


def edges_in_question(places: DataFrame, edges: DataFrame) -> DataFrame:
    """For each cell of the finest width that holds places, the edges that may be the nearest ones of a place in it.

    ``places`` has ``_px, _py``, ``edges`` has ``x1, y1, x2, y2`` and columns of its own; the result adds the cell as ``_cx, _cy``. The search goes from
    wide cells to narrow ones. A cell takes over the edges of the wider cell around it, but for those that are farther from all
    of its points than another edge is from any of them.
    """
    found = None
    for width in _SEARCH_CELLS:
        cells = places.select(F.floor(F.col("_px") / width).alias("_cx"), F.floor(F.col("_py") / width).alias("_cy")).distinct()
        coarse = F.broadcast if width >= _COARSE_DEG else lambda df: df
        if found is None:
            pairs = edges.crossJoin(coarse(cells))
        else:
            wider = found.withColumnsRenamed({"_cx": "_wx", "_cy": "_wy"})
            cells = cells.withColumns({"_wx": F.floor(F.col("_cx") / _CELLS_PER_SIDE), "_wy": F.floor(F.col("_cy") / _CELLS_PER_SIDE)})
            pairs = wider.join(coarse(cells), ["_wx", "_wy"]).drop("_wx", "_wy")
        w = f"{width!r}D"
        limits = pairs.groupBy("_cx", "_cy").agg(F.min(F.expr(_MOST_DISTANCE.format(w=w))).alias("_limit"))
        # The margin is for rounding.
        near = F.expr(_LEAST_DISTANCE.format(w=w)) <= F.col("_limit") * (1 + 1e-9) + 1e-9
        found = pairs.join(coarse(limits), ["_cx", "_cy"]).where(near).drop("_limit").checkpoint()
    return found


def nearest_feature(points: DataFrame, features: DataFrame, key: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Nearest feature (by planar distance to its edges) for each point.

    Each position is compared once, and only with the edges that :func:`edges_in_question` leaves for its cell, however far away the features are. Output:
    ``key``, ``nearest_idsls``, ``distance_deg``. Ties go to the smallest id.
    """
    shared_dir(points.sparkSession)
    points = points.select(key, F.col(lon).alias("_px"), F.col(lat).alias("_py"))
    places = points.select("_px", "_py").dropna().distinct().checkpoint()
    edges = features.select(F.col("idsls").alias("_fid"), F.explode(F.flatten("part_edges")).alias("e")).select("_fid", "e.*").dropna().checkpoint()
    finest = _SEARCH_CELLS[-1]
    in_cells = places.withColumns({"_cx": F.floor(F.col("_px") / finest), "_cy": F.floor(F.col("_py") / finest)})
    pairs = in_cells.join(edges_in_question(places, edges), ["_cx", "_cy"])
    best = pairs.groupBy("_px", "_py").agg(F.min(F.struct(F.expr(_EDGE_DISTANCE).alias("d"), "_fid")).alias("_b"))
    return points.join(best, ["_px", "_py"]).select(key, F.col("_b._fid").alias("nearest_idsls"), F.col("_b.d").alias("distance_deg"))
