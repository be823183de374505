"""Session helpers: table paths and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "titikcek.output.dir"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder, which is then
    registered as its checkpoint folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random sub-folder; the shared folder is its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running titikcek jobs")
    folder = tempfile.mkdtemp(prefix="titikcek-")
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Root folder of job outputs: ``titikcek.output.dir``, else one in the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/titikcek-out"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Output folder of one job, keyed by the job name and its input paths."""
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"

