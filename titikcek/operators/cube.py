"""The dashboard's numbers for every choice of filters, and its answers from that table alone.

A choice sets each selector to one value or to ``Semua`` (all). The table has a row for each
choice that some map anomaly matches, so a click is a look-up of a few rows: the register need
not be validated again. The column ``filters`` says which selectors are set, such as ``1010`` for district and
village; the written table has a folder for each, and a look-up reads one or two of them.

Null, empty text and ``Semua`` itself are no values to choose: anomalies that have them count where their selector is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titikcek.schema import ALL, UNKNOWN_DISTRICT

SELECTORS = ["nmkab", "nmkec", "nmdesa", "gc_username"]
_BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]
_MEASURES = ["anomaly_count", "point_count", *_BOUNDS]


def _summed() -> list:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _MEASURES[:2]] + [(F.min if c.startswith("min") else F.max)(c).alias(c) for c in _BOUNDS]


def anomaly_cube(map_anomalies: DataFrame) -> DataFrame:
    """Selectors, ``filters``, ``anomaly_count``, ``point_count`` and bounds for each choice that some anomaly matches.

    Only points with finite ``lon`` and ``lat`` count for the bounds. The choice without any filter always has a row.
    """
    finite = ~F.isnan("lon") & ~F.isnan("lat") & (F.abs("lon") < float("inf")) & (F.abs("lat") < float("inf"))
    place = [F.when(finite, F.col(c[-3:])).alias(c) for c in _BOUNDS]
    chosen = [F.when(~F.col(c).isin("", ALL), F.col(c)).alias(c) for c in SELECTORS]
    rows = map_anomalies.select(*chosen, F.lit(1).cast("long").alias("anomaly_count"), F.when(finite, 1).otherwise(0).cast("long").alias("point_count"), *place)
    # Anomalies alike in all selectors are added up first: only these sums are copied for each of the sixteen groupings.
    sums = rows.groupBy(*SELECTORS).agg(*_summed())
    # A row that counts nothing gives an empty map its total of 0.
    nothing = map_anomalies.sparkSession.range(1).select(
        *(F.lit(None).cast("string").alias(c) for c in SELECTORS), *(F.lit(0).cast("long").alias(c) for c in _MEASURES[:2]), *(F.lit(None).cast("double").alias(c) for c in _BOUNDS))
    cube = sums.unionByName(nothing).cube(*SELECTORS).agg(*_summed(), *(F.grouping(c).alias(f"_all_{c}") for c in SELECTORS))
    for c in SELECTORS:
        cube = cube.where((F.col(f"_all_{c}") == 1) | F.col(c).isNotNull())
    return cube.select(*(F.coalesce(c, F.lit(ALL)).alias(c) for c in SELECTORS), *_MEASURES,
                       F.concat(*((1 - F.col(f"_all_{c}")).cast("string") for c in SELECTORS)).alias("filters"))


def _rows(cube: DataFrame, *values: str | None) -> DataFrame:
    """Rows of all choices with these values; None stands for every value but ``Semua``."""
    found = cube.where(F.col("filters") == "".join("0" if v == ALL else "1" for v in values))
    for c, v in zip(SELECTORS, values, strict=True):
        if v is not None:
            found = found.where(F.col(c) == v)
    return found


def total(cube: DataFrame, kab: str = ALL, kec: str = ALL, desa: str = ALL, user: str = ALL) -> DataFrame:
    """One row with ``anomaly_count``."""
    return _rows(cube, kab, kec, desa, user).agg(F.coalesce(F.sum("anomaly_count"), F.lit(0)).alias("anomaly_count"))


def extent(cube: DataFrame, kab: str = ALL, kec: str = ALL, desa: str = ALL, user: str = ALL) -> DataFrame:
    """One row with ``point_count`` and the bounds of the points."""
    return _rows(cube, kab, kec, desa, user).agg(*_summed()[1:])


def by_district(cube: DataFrame, kab: str = ALL, kec: str = ALL, desa: str = ALL, user: str = ALL) -> DataFrame:
    """``nmkab, anomaly_count``, largest first; anomalies without a district name count as unknown."""
    found = _rows(cube, kab, kec, desa, user).select("nmkab", "anomaly_count")
    if kab == ALL:
        named = _rows(cube, None, kec, desa, user).select("nmkab", "anomaly_count")
        # What the named districts leave of the total is unknown.
        found = found.select(F.lit(UNKNOWN_DISTRICT).alias("nmkab"), "anomaly_count").unionByName(named).unionByName(
            named.select(F.lit(UNKNOWN_DISTRICT).alias("nmkab"), (-F.col("anomaly_count")).alias("anomaly_count")))
    found = found.groupBy("nmkab").agg(F.sum("anomaly_count").alias("anomaly_count")).where("anomaly_count > 0")
    return found.orderBy(F.desc("anomaly_count"), "nmkab")


def options(cube: DataFrame) -> DataFrame:
    """``facet, value``: all values that the selectors offer."""
    single = cube.where(F.col("filters").isin("1000", "0100", "0010", "0001"))
    value = F.explode(F.array(*(F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in SELECTORS)))
    return single.select(value.alias("f")).select("f.*").where(F.col("value") != ALL)


def cascading_options(cube: DataFrame, kab: str = ALL, kec: str = ALL) -> DataFrame:
    """``level, value, effective_kec``: subdistricts of the district and villages of both; a subdistrict that it lacks resets to all."""
    if kec != ALL and _rows(cube, kab, kec, ALL, ALL).isEmpty():
        kec = ALL
    found = _rows(cube, kab, None, ALL, ALL).select(F.lit("kec").alias("level"), F.col("nmkec").alias("value"))
    found = found.unionByName(_rows(cube, kab, kec, None, ALL).select(F.lit("desa").alias("level"), F.col("nmdesa").alias("value")))
    return found.withColumn("effective_kec", F.lit(kec))
