"""Per-district outputs with a manifest of what was written.

Rows are written in one pass with ``partitionBy`` on the output name, so each
district lands in its own folder (``file=<name>``) and no district's rows go
through one task or the driver. The name column is a copy, so every output
file keeps all of its data columns, the district code included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.text import district_file_name, extract_kbli
from titikcek.schema import PROVINCE_CODE, REGISTER_COLUMNS, UNKNOWN_NAME

FILE_COLUMN = "file"
CODE_COLUMN = "code"


def _read_manifest(spark: SparkSession, path: str, key_cols: list[str]) -> DataFrame:
    written = spark.read.option("basePath", path).parquet(path)
    return written.groupBy(*key_cols, F.col(FILE_COLUMN).alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))


def export_anomalies_by_district(spark: SparkSession, anomalies: DataFrame, out_dir: str,
                                 province: str = PROVINCE_CODE) -> DataFrame:
    """One output per non-empty ``kdkab`` named ``data_anomali_<province><kdkab>``.

    Returns the manifest ``kdkab, file_name, row_count`` read back from the
    written files. With no anomalies nothing is written and the manifest is
    empty.
    """
    rows = anomalies.where(F.col("kdkab").isNotNull() & (F.col("kdkab") != ""))
    rows = rows.withColumn(FILE_COLUMN, F.concat(F.lit(f"data_anomali_{province}"), F.col("kdkab")))
    rows.write.mode("overwrite").partitionBy(FILE_COLUMN).parquet(out_dir)
    if not _has_partitions(spark, out_dir):
        return spark.createDataFrame([], "kdkab string, file_name string, row_count bigint")
    return _read_manifest(spark, out_dir, ["kdkab"]).select("kdkab", "file_name", "row_count")


def district_names(register: DataFrame) -> DataFrame:
    """One display name per ``kdkab``: the smallest non-null name, else ``UNKNOWN``."""
    return register.groupBy("kdkab").agg(
        F.coalesce(F.min("nmkab"), F.lit(UNKNOWN_NAME)).alias("nmkab"),
        F.count_distinct("nmkab").alias("name_count"),
    )


def with_outputs(register: DataFrame, names: DataFrame) -> DataFrame:
    """Every register row with ``KBLI`` and the output that it goes to; ``names`` has one row per code as ``_kdkab, _name``."""
    rows = register.select(*REGISTER_COLUMNS, extract_kbli("kegiatan_usaha").alias("KBLI"))
    # The few names are broadcast: a shuffle by code would send each district's rows through one task.
    rows = rows.join(F.broadcast(names), rows["kdkab"].eqNullSafe(names["_kdkab"]), "left")
    rows = rows.withColumn(FILE_COLUMN, district_file_name("SBR_", F.col("kdkab"), F.col("_name")))
    # Codes that share a file name, such as a missing and an empty one, stay in folders of their own.
    rows = rows.withColumn(CODE_COLUMN, F.coalesce(F.concat(F.lit("kd"), "kdkab"), F.lit("none")))
    return rows.select(*REGISTER_COLUMNS, "KBLI", FILE_COLUMN, CODE_COLUMN)


def convert_register_by_district(spark: SparkSession, register: DataFrame, out_dir: str) -> DataFrame:
    """Every register row plus ``KBLI``, one output ``SBR_<kdkab>_<name>`` per district.

    The district name is chosen once per code (:func:`district_names`) and
    joined back, so a code's rows all go to one output. Returns the manifest
    ``kdkab, nmkab, file_name, row_count``.
    """
    names = district_names(register).select(
        F.col("kdkab").alias("_kdkab"), F.col("nmkab").alias("_name"))
    with_outputs(register, names).write.mode("overwrite").partitionBy(FILE_COLUMN, CODE_COLUMN).parquet(out_dir)
    if not _has_partitions(spark, out_dir):
        return spark.createDataFrame([], "kdkab string, nmkab string, file_name string, row_count bigint")
    written = spark.read.option("basePath", out_dir).parquet(out_dir)
    counts = written.groupBy("kdkab", F.col(FILE_COLUMN).alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(names, counts["kdkab"].eqNullSafe(names["_kdkab"])).select(
        "kdkab", F.col("_name").alias("nmkab"), "file_name", "row_count")


def _has_partitions(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.isDirectory() for st in fs.listStatus(hpath))
