"""Streaming views of ground-check submissions as they arrive.

The source is the submission log read as a stream of Parquet files. Client
retries repeat a ``submission_id`` with identical content, so each job keeps a
table of the ids it has taken and skips them from then on, however late a copy or a
first submission arrives. Each micro-batch is then
flagged with the batch location rule (a stream of static boundary features)
and written to a table that a replayed batch rewrites identically, so a
restart from the checkpoint neither loses nor double counts submissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titikcek.functions.coords import parse_coord
from titikcek.operators.spatial import prepare_features, spatial_join_within
from titikcek.plans.pipeline import CONTAINMENT_SQL
from titikcek.schema import (
    CHECK_RESULT, CHECK_STATUS, LABEL_INVALID, LABEL_OK, LABEL_OUTSIDE, SUBMISSION_SCHEMA,
)
from titikcek.session import job_dir, read_table, table_path
from titikcek.streaming.tables import (
    read_append_table, read_batches_before, read_version, read_version_before, write_batch, write_version,
)

LATE_LIMIT_S = 24 * 3600

FLAGGED_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("idsbr", T.StringType()),
    T.StructField("gc_username", T.StringType()),
    T.StructField("located_idsls", T.StringType()),
    T.StructField("vflag_006", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])


def submission_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Submissions as a stream, copies included."""
    reader = spark.readStream.schema(SUBMISSION_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/gc_submission[.]parquet")


def flag_submissions(batch: DataFrame, features: DataFrame) -> DataFrame:
    """Flag distinct submissions with the location rule; one row per submission."""
    pts = batch.select(
        "submission_id", "idsbr", "gc_username", "gcs_result", "latlong_status_gc", "submitted_at", "received_at",
        parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"))
    m = spatial_join_within(pts, features, how="left", feature_cols=["idsls", "iddesa"])
    per = m.groupBy("submission_id").agg(
        F.first("idsbr").alias("idsbr"), F.first("gc_username").alias("gc_username"),
        F.first("gcs_result").alias("gcs_result"), F.first("latlong_status_gc").alias("latlong_status_gc"),
        F.first("submitted_at").alias("submitted_at"), F.first("received_at").alias("received_at"),
        F.min("idsls").alias("located_idsls"), F.count("iddesa").alias("_matches"))
    found = F.col("gcs_result") == CHECK_RESULT
    flag = (
        F.when(found & (F.col("latlong_status_gc") == CHECK_STATUS) & (F.col("_matches") == 0), F.lit(LABEL_OUTSIDE))
        .when(found & ~F.coalesce(F.col("latlong_status_gc") == CHECK_STATUS, F.lit(False)), F.lit(LABEL_INVALID))
        .otherwise(F.lit(LABEL_OK))
    )
    return per.select("submission_id", "idsbr", "gc_username", "located_idsls", flag.alias("vflag_006"),
                      "submitted_at", "received_at")


def new_submissions(batch: DataFrame, taken_dir: str, batch_id: int) -> DataFrame:
    """One row for each submission of the batch that no earlier batch had; remembers their ids in ``taken_dir``."""
    taken = read_batches_before(batch.sparkSession, taken_dir, batch_id, "submission_id long")
    new = batch.dropDuplicates(["submission_id"]).join(taken, "submission_id", "left_anti")
    write_batch(new.select("submission_id"), taken_dir, batch_id)
    return new


def _run(stream: DataFrame, checkpoint: str, handler, available_now: bool = True):
    """Hand each micro-batch's new submissions to ``handler``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(new_submissions(batch, f"{checkpoint}-taken", batch_id), batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_features(read_table(spark, data_dir, "sls_boundary")).persist()


def run_validate_submissions(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True):
    """Append flagged submissions to ``<out_dir>/table``; the checkpoint lives beside it."""
    features = _features(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(flag_submissions(batch, features), f"{out_dir}/table", batch_id)

    return _run(submission_stream(spark, data_dir), f"{out_dir}/checkpoint", handle, available_now)


def _out(spark: SparkSession, job: str, data_dir: str) -> str:
    return job_dir(spark, job, table_path(data_dir, "gc_submission"), table_path(data_dir, "sls_boundary"))


def stream_validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, "stream_flagged_submissions", data_dir)
    run_validate_submissions(spark, data_dir, out)
    return read_append_table(spark, f"{out}/table", FLAGGED_SCHEMA).select(
        "submission_id", "idsbr", "gc_username", "located_idsls", "vflag_006")


COUNTS_SCHEMA = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("submissions", T.LongType()),
    T.StructField("anomalies", T.LongType()),
])


def stream_anomaly_counts_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per located district (characters 3-4 of the containing feature id)."""
    out = _out(spark, "stream_anomaly_counts_by_district", data_dir)
    features = _features(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        f = flag_submissions(batch, features)
        counts = f.groupBy(F.substring("located_idsls", 3, 2).alias("district")).agg(
            F.count(F.lit(1)).alias("submissions"), F.count_if(F.col("vflag_006") != LABEL_OK).alias("anomalies"))

        def merge(prev, new):
            both = new if prev is None else prev.unionByName(new)
            return both.groupBy("district").agg(F.sum("submissions").alias("submissions"),
                                                F.sum("anomalies").alias("anomalies"))

        write_version(spark, f"{out}/table", batch_id, counts, merge)

    _run(submission_stream(spark, data_dir), f"{out}/checkpoint", handle)
    return read_version(spark, f"{out}/table", COUNTS_SCHEMA)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("gc_username", T.StringType()),
    T.StructField("submissions", T.LongType()),
    T.StructField("anomalies", T.LongType()),
])


_PROGRESS_SCHEMA = T.StructType([T.StructField("received_to", T.TimestampType())])
_HOURLY_KEYS = ["window_start", "gc_username"]


def _hourly_sum(df: DataFrame) -> DataFrame:
    return df.groupBy(*_HOURLY_KEYS).agg(F.sum("submissions").alias("submissions"), F.sum("anomalies").alias("anomalies"))


def _is_final(received_to) -> Column:
    """Whether a submission of this window that arrives from now on would be more than a day late."""
    return F.coalesce(F.unix_micros("window_start") + (3600 + LATE_LIMIT_S) * 1_000_000 <= F.unix_micros(F.lit(received_to)), F.lit(False))


def run_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str, files_per_trigger: int | None = None) -> None:
    """Count submissions by hour and officer, and hand out each window once it can no longer change.

    Three tables lie below ``out_dir``. ``final`` gets each window once, in the batch after which all further submissions for it are late.
    ``open`` has the counts of the other windows so far. Submissions arrive in the order of ``received_at``; should a file come out of
    order and add to a window that is final already, the additional counts go to ``corrections``.
    """
    features = _features(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_version_before(spark, f"{out_dir}/progress", batch_id, _PROGRESS_SCHEMA).agg(F.max("received_to")).first()[0]
        now = max((t for t in (before, batch.agg(F.max("received_at")).first()[0]) if t is not None), default=None)
        lag = F.unix_micros("received_at") - F.unix_micros("submitted_at")
        flagged = flag_submissions(batch.where(lag <= F.lit(LATE_LIMIT_S * 1_000_000)), features)
        counts = flagged.groupBy(F.window("submitted_at", "1 hour").start.alias("window_start"), "gc_username").agg(
            F.count(F.lit(1)).alias("submissions"), F.count_if(F.col("vflag_006") != LABEL_OK).alias("anomalies"))
        write_batch(counts, f"{out_dir}/counted", batch_id)
        counts = spark.read.schema(HOURLY_SCHEMA).parquet(f"{out_dir}/counted/batch={batch_id}")
        write_batch(counts.where(_is_final(before)), f"{out_dir}/corrections", batch_id)
        waiting = _hourly_sum(read_version_before(spark, f"{out_dir}/open", batch_id, HOURLY_SCHEMA).unionByName(counts.where(~_is_final(before))))
        write_batch(waiting.where(_is_final(now)), f"{out_dir}/final", batch_id)
        write_version(spark, f"{out_dir}/open", batch_id, waiting.where(~_is_final(now)), lambda _, new: new)
        write_version(spark, f"{out_dir}/progress", batch_id, spark.createDataFrame([(now,)], _PROGRESS_SCHEMA), lambda _, new: new)

    _run(submission_stream(spark, data_dir, files_per_trigger), f"{out_dir}/checkpoint", handle)


def stream_hourly_officer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly (UTC) submission and anomaly counts per officer by submission time, without submissions that came more than a day late.

    Returns the final windows with their corrections, and those still open.
    """
    out = _out(spark, "stream_hourly_officer_counts", data_dir)
    run_hourly_counts(spark, data_dir, out)
    parts = [read_append_table(spark, f"{out}/{name}", HOURLY_SCHEMA) for name in ("final", "corrections")]
    return _hourly_sum(parts[0].unionByName(parts[1]).unionByName(read_version(spark, f"{out}/open", HOURLY_SCHEMA)))


LATEST_COLUMNS = ["idsbr", "submission_id", "gcid", "gc_username", "gcs_result", "latitude_gc", "longitude_gc",
                  "latlong_status_gc", "submitted_at", "received_at"]


def _latest(df: DataFrame) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in LATEST_COLUMNS if c != "idsbr"])
    order = F.struct("submitted_at", "received_at", "submission_id")
    return df.groupBy("idsbr").agg(F.max_by(payload, order).alias("s")).select("idsbr", "s.*")


def stream_latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest submission per business, upserted batch by batch (late arrivals still count)."""
    out = _out(spark, "stream_latest_submission", data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _latest(batch.select(*LATEST_COLUMNS))

        def merge(prev, cur):
            return cur if prev is None else _latest(prev.unionByName(cur))

        write_version(spark, f"{out}/table", batch_id, new, merge)

    _run(submission_stream(spark, data_dir), f"{out}/checkpoint", handle)
    schema = T.StructType([f for f in SUBMISSION_SCHEMA.fields if f.name in LATEST_COLUMNS])
    schema = T.StructType([schema[c] for c in LATEST_COLUMNS])
    return read_version(spark, f"{out}/table", schema).drop("received_at")


# DuckDB SQL over the same tables: the final state of each stream. -----------------

_SUBMISSION_POINTS_SQL = """
subs AS (SELECT DISTINCT ON (submission_id) * FROM gc_submission ORDER BY submission_id),
pts AS (
  SELECT submission_id AS pid, idsbr, gc_username, gcs_result, latlong_status_gc, submitted_at, received_at,
    CASE WHEN regexp_matches(longitude_gc, '^-?[0-9]+([.,][0-9]+)?$')
         THEN CAST(replace(longitude_gc, ',', '.') AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(latitude_gc, '^-?[0-9]+([.,][0-9]+)?$')
         THEN CAST(replace(latitude_gc, ',', '.') AS DOUBLE) END AS lat
  FROM subs
)"""

SUBMISSION_FLAGS_SQL = "WITH " + _SUBMISSION_POINTS_SQL + "," + CONTAINMENT_SQL + """,
loc AS (SELECT pid, min(idsls) AS located_idsls, count(*) AS matches FROM hits GROUP BY pid),
flags AS (
  SELECT pts.pid AS submission_id, pts.idsbr, pts.gc_username, loc.located_idsls,
    CASE WHEN gcs_result = '1' AND latlong_status_gc = 'valid' AND coalesce(loc.matches, 0) = 0
           THEN '🙅: kode wilayah gc berada diluar kab/kot & tidak sesuai dengan koordinat di peta wilkerstat'
         WHEN gcs_result = '1' AND NOT coalesce(latlong_status_gc = 'valid', false) THEN '🙅: latlong_status_gc invalid'
         ELSE 'sesuai' END AS vflag_006,
    pts.submitted_at, pts.received_at
  FROM pts LEFT JOIN loc ON pts.pid = loc.pid
)"""

STREAM_VALIDATE_SUBMISSIONS_SQL = SUBMISSION_FLAGS_SQL + """
SELECT submission_id, idsbr, gc_username, located_idsls, vflag_006 FROM flags"""

STREAM_ANOMALY_COUNTS_BY_DISTRICT_SQL = SUBMISSION_FLAGS_SQL + """
SELECT substr(located_idsls, 3, 2) AS district, count(*) AS submissions,
       count(*) FILTER (WHERE vflag_006 <> 'sesuai') AS anomalies FROM flags GROUP BY 1"""

STREAM_HOURLY_OFFICER_COUNTS_SQL = SUBMISSION_FLAGS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, submitted_at) AS window_start, gc_username, count(*) AS submissions,
       count(*) FILTER (WHERE vflag_006 <> 'sesuai') AS anomalies
FROM flags WHERE epoch_us(received_at) - epoch_us(submitted_at) <= 86400000000 GROUP BY 1, 2"""

STREAM_LATEST_SUBMISSION_SQL = """
WITH subs AS (SELECT DISTINCT ON (submission_id) * FROM gc_submission ORDER BY submission_id)
SELECT DISTINCT ON (idsbr) idsbr, submission_id, gcid, gc_username, gcs_result, latitude_gc, longitude_gc,
       latlong_status_gc, submitted_at
FROM subs ORDER BY idsbr, submitted_at DESC, received_at DESC, submission_id DESC"""
