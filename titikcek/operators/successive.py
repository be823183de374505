"""Pairs of successive rows, also in groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of the slices that time is cut into.
SLICE_MICROS = 3600 * 1_000_000


def time_slice(at: Column | str) -> Column:
    return F.floor(F.unix_micros(at) / SLICE_MICROS)


def successive_pairs(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``keys``, ``earlier`` and ``later``: each row and the one after it among the rows with equal ``keys``.

    ``order`` starts with a timestamp and leaves no ties; null keys are equal. Rows are ordered within slices of time, so a
    group spreads over many tasks. Only the first and last rows of the slices are then ordered as a whole, and their
    number depends on the time covered, not on the number of rows.
    """
    at = [F.col(f"row.{c}") for c in order]
    sliced = rows.select(*keys, time_slice(order[0]).alias("slice"), F.struct(*(c for c in rows.columns if c not in keys)).alias("row"))
    within = Window.partitionBy(*keys, "slice").orderBy(*at)
    near = sliced.withColumn("before", F.lag("row").over(within)).withColumn("after", F.lead("row").over(within))
    ends = near.where("before IS NULL OR after IS NULL")
    across = ends.withColumn("earlier", F.lag("row").over(Window.partitionBy(*keys).orderBy(*at))).where("before IS NULL AND earlier IS NOT NULL")
    pair = lambda earlier: [*keys, F.col(earlier).alias("earlier"), F.col("row").alias("later")]
    return near.where("before IS NOT NULL").select(*pair("before")).unionByName(across.select(*pair("earlier")))
