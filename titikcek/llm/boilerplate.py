"""Line dedup by site-relative frequency.

A line that stands on a large share of a host's pages is boilerplate: a menu,
a notice, a footer. For each host, the pages that contain a line are divided
by all pages of the host, and lines above a ratio are dropped from all its
pages. Copies of a page count as one, since a page that is copied often is not
made of boilerplate. The table of dropped lines stays small by construction: a host has at
most (lines of a page / ratio) of them. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm.tables import written
from titikcek.session import read_table

#: Share of a host's pages from which on a line is boilerplate.
RATIO = 0.05
#: Pages that must contain the line besides, so that small hosts keep what a few pages quote.
MIN_PAGES = 5


def _line_key(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, lines``: keys of the lines that exceed the ratio, one row for each host that has any.

    Lines are compared without surrounding spaces; blank lines never count. A
    page counts once for a line, however often it has it, and pages of a host
    that have the same lines count as one page. Pages without a host form a
    host of their own.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.trim(x) != "")
    pages = docs.select(F.col(host).alias("host"), F.transform(lines, _line_key).alias("lines"))
    pages = pages.withColumn("copy", F.xxhash64("lines")).dropDuplicates(["host", "copy"])
    totals = pages.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("pages"))
    counted = pages.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    common = counted.where(F.col("n") >= min_pages).join(totals, F.col("host").eqNullSafe(F.col("_host")))
    return common.where(F.col("n") / F.col("pages") >= ratio).groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` without boilerplate lines, and with ``n_dropped_lines`` (replaced if it exists).

    A text that loses no line stays exactly as it is; a null text stays null.
    """
    common = written(boilerplate_lines(docs, host, ratio, min_pages), "boilerplate").select(
        F.col("host").alias("_common_host"), F.col("lines").alias("_common"))
    split = F.split("text", "\n")
    found = docs.drop("n_dropped_lines").join(common, F.col(host).eqNullSafe(F.col("_common_host")), "left")
    kept = F.filter(split, lambda x: ~((F.trim(x) != "") & F.array_contains("_common", _line_key(x))))
    found = found.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
    dropped = F.coalesce(F.size(split) - F.size("_kept"), F.lit(0))
    found = found.withColumn("n_dropped_lines", F.when(F.col("_kept").isNull(), 0).otherwise(dropped))
    return found.withColumn("text", F.when(F.col("n_dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text"))).drop(
        "_common_host", "_common", "_kept")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on its pages."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))
