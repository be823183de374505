"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is
written and read again, so that a failure costs one stage at most:

* ``quality``: drop documents that the quality classifier rejects;
* ``lines``: drop the lines that a source repeats on its pages;
* ``near_duplicates``: keep one document of each near-duplicate class;
* ``benchmark``: drop documents that hold a passage of the benchmark;
* ``packing``: cut and pack the rest into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.llm import boilerplate, decontamination, neardup, packing, quality
from titikcek.llm.tables import written
from titikcek.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, model, "_quality").where(F.col("_quality") >= quality.GOOD).drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = boilerplate.drop_boilerplate(docs)
    n_chars = F.when(F.col("n_dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return neardup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(packing.pieces(docs))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
