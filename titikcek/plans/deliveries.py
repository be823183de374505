"""Jobs over the raw JSON deliveries: parsing, quarantine, schema drift and the register merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.operators import validation as V
from titikcek.plans.pipeline import boundaries, dump, register
from titikcek.schema import FLAG_COLUMN, LABEL_OK, REGISTER_COLUMNS
from titikcek.session import job_dir, table_path
from titikcek.sinks.tables import stage
from titikcek.sources import dumps as J


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.quarantine_bad_lines(dump(spark, data_dir))


def file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.file_record_counts(dump(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.schema_drift_report(dump(spark, data_dir))


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def dump_day_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted records and flagged anomalies per delivery day (UTC)."""
    rows = J.extract_register_with_source(dump(spark, data_dir)).withColumn("day", _utc_day(F.col("dumped_at")))
    records = rows.groupBy("day").agg(F.count(F.lit(1)).alias("records"))
    flagged = V.validate_register(rows, boundaries(spark, data_dir), extra=["day"])
    anomalies = flagged.groupBy(F.col("day").alias("_d")).agg(
        F.count_if(F.col(FLAG_COLUMN) != LABEL_OK).alias("anomalies"))
    return records.join(anomalies, records["day"] == anomalies["_d"], "left").select(
        "day", "records", F.coalesce("anomalies", F.lit(0)).alias("anomalies"))


def merge_register(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Newest record per business: a delivery beats the register; later delivery, file, line win.

    Register copies of one id that differ are told apart by a hash of their content, so every run keeps the same one.

    One grouped ``max_by`` per id; Spark combines map-side, so a frequent id
    never sends all its rows to one task.
    """
    reg = staged.where(F.col("idsbr").isNotNull()).select(
        *REGISTER_COLUMNS, F.lit(0).alias("_p"), F.lit(None).cast("timestamp").alias("dumped_at"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit("register").alias("record_source"))
    new = records.where(F.col("idsbr").isNotNull()).select(
        *REGISTER_COLUMNS, F.lit(1).alias("_p"), "dumped_at", "file_name", "line_no",
        F.lit("dump").alias("record_source"))
    both = reg.unionByName(new)
    payload = F.struct(*[F.col(c) for c in REGISTER_COLUMNS if c != "idsbr"], F.col("record_source"))
    order = F.struct("_p", "dumped_at", "file_name", "line_no", F.xxhash64(*REGISTER_COLUMNS))
    best = both.groupBy("idsbr").agg(F.max_by(payload, order).alias("w"))
    return best.select("idsbr", "w.*").select(*REGISTER_COLUMNS, "record_source")


def register_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the deliveries into the register and write the merged table (idempotent)."""
    out_dir = out_dir or job_dir(spark, "merged_register", table_path(data_dir, "biz_register"),
                                 table_path(data_dir, "biz_dump"))
    merged = merge_register(register(spark, data_dir), J.extract_register_with_source(dump(spark, data_dir)))
    return stage(spark, merged, out_dir)


def anomaly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose anomaly status differs between the register and the merged register."""
    b = boundaries(spark, data_dir)
    merged = merge_register(register(spark, data_dir), J.extract_register_with_source(dump(spark, data_dir)))

    def status(df: DataFrame, name: str) -> DataFrame:
        f = V.validate_register(df.select(*REGISTER_COLUMNS), b)
        return f.where(F.col("idsbr").isNotNull()).groupBy("idsbr").agg(
            F.max(F.col(FLAG_COLUMN) != LABEL_OK).alias(name))

    before = status(register(spark, data_dir), "before_anomaly")
    after = status(merged, "after_anomaly")
    j = before.join(after, "idsbr", "full_outer").select(
        "idsbr", F.coalesce("before_anomaly", F.lit(False)).alias("before_anomaly"),
        F.coalesce("after_anomaly", F.lit(False)).alias("after_anomaly"))
    return j.where(F.col("before_anomaly") != F.col("after_anomaly")).withColumn(
        "change", F.when(F.col("after_anomaly"), "new").otherwise("resolved"))
