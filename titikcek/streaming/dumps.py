"""Continuous ingestion of delivery files into the staged register.

Delivery files are read as a stream; each micro-batch is parsed with the
batch parser, well-formed records go to the staged register and malformed
lines (with file name and line number) to the quarantine. Both are append
tables with one folder per batch, so a replay after a restart rewrites the
same folder and every line is taken exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from titikcek.schema import DUMP_SCHEMA, REGISTER_COLUMNS
from titikcek.session import job_dir, table_path
from titikcek.sources import dumps as J
from titikcek.streaming.tables import read_append_table, write_batch

STAGED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REGISTER_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)


def run_ingest(spark: SparkSession, source_glob: str, out_dir: str, available_now: bool = True,
               files_per_trigger: int | None = None):
    reader = spark.readStream.schema(DUMP_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each write reads the lines anew: parsed ones held in memory would be many times the size of their file.
        good = J.extract_register_with_source(batch).drop("dumped_at")
        write_batch(good, f"{out_dir}/staged", batch_id)
        write_batch(J.quarantine_bad_lines(batch), f"{out_dir}/quarantine", batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_ingest_dumps", table_path(data_dir, "biz_dump"))
    run_ingest(spark, f"{data_dir.rstrip('/')}/biz_dump[.]parquet", out)
    return read_append_table(spark, f"{out}/staged", STAGED_SCHEMA)
