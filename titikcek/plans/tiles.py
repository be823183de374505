"""Map tiles of the anomalies: grouped markers for each zoom level, and a grid fit for the public."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titikcek.plans.pipeline import located_anomalies
from titikcek.session import job_dir, table_path
from titikcek.sinks.geojson import write_areas
from titikcek.sinks.tables import stage

#: Deepest zoom level, and cells along each side of a tile.
MAX_ZOOM = 14
TILE_CELLS = 16
#: Businesses that each cell of the public grid has at least.
LEAST_BUSINESSES = 10


def tile_place(lon: str, lat: str, n: int) -> tuple[Column, Column]:
    """Column and row of a point on the Web Mercator map, cut into ``n`` by ``n`` squares."""
    p = F.radians(F.col(lat))
    return F.floor(F.lit(n) * (F.col(lon) + 180) / 360), F.floor(F.lit(n) * (1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2)


def on_map(lon: str, lat: str) -> Column:
    return (F.col(lon) >= -180) & (F.col(lon) < 180) & F.col(lat).between(-85, 85)


def marker_cells(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Count and mean position of the points in each cell of the Web Mercator tiles, for all zoom levels.

    Points are counted in the cells of the deepest level first; each of the others sums those counts, four cells to one a level.
    Points beyond 85 degrees of latitude, or not in [-180, 180) of longitude, are on no tile.
    """
    x, y = tile_place(lon, lat, TILE_CELLS * 2 ** MAX_ZOOM)
    deepest = points.where(on_map(lon, lat)).groupBy(x.alias("x"), y.alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(lon).alias("lon"), F.sum(lat).alias("lat"))
    side = F.pow(F.lit(2), MAX_ZOOM - F.col("z")).cast("long")
    cells = deepest.withColumn("z", F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))))
    cells = cells.groupBy("z", F.floor(F.col("x") / side).alias("cell_x"), F.floor(F.col("y") / side).alias("cell_y")).agg(
        F.sum("n").alias("anomaly_count"), (F.sum("lon") / F.sum("n")).alias("lon"), (F.sum("lat") / F.sum("n")).alias("lat"))
    tile = lambda c: F.floor(F.col(c) / TILE_CELLS)
    return cells.select("z", tile("cell_x").alias("tile_x"), tile("cell_y").alias("tile_y"), "cell_x", "cell_y", "anomaly_count", "lon", "lat")


def anomaly_map_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the markers in the order of their tiles, so that reading one tile skips nearly all of the table."""
    out_dir = out_dir or job_dir(spark, "anomaly_tiles", table_path(data_dir, "biz_register"))
    tile = ["z", "tile_x", "tile_y"]
    return stage(spark, marker_cells(located_anomalies(spark, data_dir)).repartitionByRange(*tile).sortWithinPartitions(*tile), out_dir)


def businesses_by_tile(points: DataFrame) -> DataFrame:
    """``z, tile_x, tile_y, business_count``: different ``idsbr`` in each tile of all zoom levels.

    The deepest tiles of a business are put in an order in which the tiles of every level lie together. Each then counts only from
    the level on where it parts from the one before, so that no business counts twice in a tile and one sort serves all levels.
    """
    x, y = tile_place("lon", "lat", 2 ** MAX_ZOOM)
    deepest = points.where(on_map("lon", "lat") & F.col("idsbr").isNotNull()).select("idsbr", x.alias("x"), y.alias("y")).distinct()
    spread = lambda c: F.conv(F.bin(c), 4, 10).cast("long")  # bits, read as digits of base 4, make room for those of the other axis
    order = Window.partitionBy("idsbr").orderBy(2 * spread("x") + spread("y"))
    parted = F.col("x").bitwiseXOR(F.lag("x").over(order)).bitwiseOR(F.col("y").bitwiseXOR(F.lag("y").over(order)))
    tiles = deepest.withColumn("z", F.coalesce(MAX_ZOOM + 1 - F.length(F.bin(parted)), F.lit(0))).groupBy("x", "y", "z").count()
    up = f"{MAX_ZOOM} - z"
    return tiles.withColumn("z", F.explode(F.sequence("z", F.lit(MAX_ZOOM)))).groupBy(
        "z", F.expr(f"shiftright(x, {up})").alias("tile_x"), F.expr(f"shiftright(y, {up})").alias("tile_y")).agg(F.sum("count").alias("business_count"))


def public_cells(points: DataFrame) -> DataFrame:
    """The finest tiles that show no group of fewer than ``LEAST_BUSINESSES`` businesses.

    From the whole map on, a tile is replaced by those of its quarters that hold points if each of them has enough businesses.
    """
    tiles = businesses_by_tile(points)
    quarters = tiles.where("z > 0").groupBy((F.col("z") - 1).alias("z"), F.shiftright("tile_x", 1).alias("tile_x"), F.shiftright("tile_y", 1).alias("tile_y"))
    least = quarters.agg(F.min("business_count").alias("least"))
    tile = ["z", "tile_x", "tile_y"]
    whole = tiles.join(least, tile, "left").where(F.col("least").isNull() | (F.col("least") < LEAST_BUSINESSES)).drop("least")
    above = whole.where("z > 0").select(*[F.col(c).alias(f"own_{c}") for c in tile], F.explode(F.sequence(F.lit(0), F.col("z") - 1)).alias("z")).select(
        "*", *[F.expr(f"shiftright(own_{c}, own_z - z)").alias(c) for c in tile[1:]])
    inside = above.join(whole.select(tile), tile, "left_semi").select(*[F.col(f"own_{c}").alias(c) for c in tile]).distinct()
    return whole.join(inside, tile, "left_anti").where(F.col("business_count") >= LEAST_BUSINESSES)


def tile_outline() -> Column:
    """GeoJSON text of the square ``z, tile_x, tile_y`` in degrees."""
    n = F.pow(F.lit(2.0), F.col("z"))

    def corner(right: int, down: int) -> Column:
        return F.array((F.col("tile_x") + right) / n * 360 - 180, F.degrees(F.atan(F.sinh(math.pi * (1 - 2 * (F.col("tile_y") + down) / n)))))

    ring = F.array(*[corner(*c) for c in ((0, 1), (1, 1), (1, 0), (0, 0), (0, 1))])
    return F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")))


def public_anomaly_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write where anomalies lie, as a grid that gives no single business away: a table, and a GeoJSON file of its squares."""
    out_dir = out_dir or job_dir(spark, "public_anomaly_grid", table_path(data_dir, "biz_register"))
    cells = stage(spark, public_cells(located_anomalies(spark, data_dir)), f"{out_dir}/cells")
    write_areas(cells.withColumn("geometry", tile_outline()), f"{out_dir}/geojson", "anomaly_grid")
    return cells
