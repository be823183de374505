"""Versions of each business record over all deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titikcek.plans.pipeline import dump
from titikcek.schema import REGISTER_COLUMNS
from titikcek.session import job_dir, table_path
from titikcek.sinks.tables import stage
from titikcek.sources.dumps import extract_register_with_source


def versions(records: DataFrame) -> DataFrame:
    """Register columns with ``version``, ``valid_from``, ``valid_to`` and the names of the ``changed`` columns.

    ``records`` also carry ``dumped_at``, ``file_name`` and ``line_no``. Of several records of a business in one delivery time, the
    one in the last file and line counts. A record like the one before it starts no version. Records without ``idsbr`` are left out.
    """
    content = F.struct(*[c for c in REGISTER_COLUMNS if c != "idsbr"])
    last = records.where("idsbr IS NOT NULL").groupBy("idsbr", "dumped_at").agg(
        F.max_by(content, F.struct("file_name", "line_no", F.xxhash64(content))).alias("now"))
    order = Window.partitionBy("idsbr").orderBy("dumped_at")
    differing = F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in REGISTER_COLUMNS if c != "idsbr"])
    first = F.col("before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(differing))
    found = last.withColumn("before", F.lag("now").over(order)).withColumn("changed", changed).where(first | (F.size("changed") > 0))
    return found.select(
        "idsbr", "now.*", F.row_number().over(order).cast("long").alias("version"), F.col("dumped_at").alias("valid_from"),
        F.lead("dumped_at").over(order).alias("valid_to"), "changed").select(*REGISTER_COLUMNS, "version", "valid_from", "valid_to", "changed")


def register_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all deliveries; the same deliveries give the same table."""
    out_dir = out_dir or job_dir(spark, "register_history", table_path(data_dir, "biz_dump"))
    return stage(spark, versions(extract_register_with_source(dump(spark, data_dir))), out_dir)
