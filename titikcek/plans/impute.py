"""Learn the district code of register rows whose code is missing or malformed.

A naive Bayes classifier over four categorical features: the officer, the
subdistrict and village names (upper-cased, trimmed) and a 0.05-degree cell
of the registered position. Training is grouped counting; scoring joins the
counts of each row's feature values, so both run as ordinary Spark
aggregations. Only classes seen with at least one of a row's values are
candidates; a row with none falls back to the most frequent class.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.coords import parse_coord
from titikcek.plans.pipeline import register
from titikcek.session import job_dir, table_path

FEATURES = ["officer", "kec", "desa", "cell"]
MIN_CLASS_ROWS = 100
ALPHA = 1.0
CELL_DEG = 0.05


def features(df: DataFrame) -> DataFrame:
    lon, lat = parse_coord("longitude"), parse_coord("latitude")
    cell = F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat_ws(":", F.floor(lon / CELL_DEG).cast("string"), F.floor(lat / CELL_DEG).cast("string")))
    def norm(c):
        return F.upper(F.trim(F.col(c)))

    return df.withColumn("officer", F.col("gc_username")).withColumn("kec", norm("nmkec")) \
        .withColumn("desa", F.concat_ws("|", norm("nmkec"), norm("nmdesa"))).withColumn("cell", cell)


def _long(df: DataFrame) -> DataFrame:
    """One row per (row features, feature name, value); a null value is a value of its own."""
    pairs = F.array(*[F.struct(F.lit(f).alias("f"), F.coalesce(F.col(f), F.lit("\u0000")).alias("v")) for f in FEATURES])
    return df.select("_fk", F.explode(pairs).alias("p")).select("_fk", "p.f", "p.v")


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per (feature, value, class) and per-class constants of the score."""
    rows = features(labelled).withColumn("_fk", F.col("kdkab"))
    long = _long(rows.select("_fk", *FEATURES))
    counts = long.groupBy("f", "v", F.col("_fk").alias("k")).agg(F.count(F.lit(1)).alias("c"))
    vocab = counts.groupBy("f").agg(F.count_distinct("v").alias("V"))
    classes = labelled.groupBy(F.col("kdkab").alias("k")).agg(F.count(F.lit(1)).alias("n_k"))
    total = labelled.count()
    const = classes.withColumn("_j", F.lit(1)).join(vocab.withColumn("_j", F.lit(1)), "_j").groupBy("k", "n_k").agg(
        F.sum(F.log(F.lit(ALPHA)) - F.log(F.col("n_k") + F.lit(ALPHA) * F.col("V"))).alias("_c"))
    const = const.select("k", (F.log(F.col("n_k") / F.lit(total)) + F.col("_c")).alias("base"), "n_k")
    return counts, const


def predict(rows: DataFrame, counts: DataFrame, const: DataFrame) -> DataFrame:
    """``predicted_kdkab`` and ``confidence`` for each distinct feature tuple of ``rows``."""
    tuples = features(rows).select(*FEATURES).distinct().withColumn(
        "_fk", F.xxhash64(*[F.coalesce(F.col(f), F.lit("\u0000")) for f in FEATURES]))
    long = _long(tuples)
    matched = long.join(counts, ["f", "v"]).groupBy("_fk", "k").agg(
        F.sum(F.log1p(F.col("c") / F.lit(ALPHA))).alias("m"))
    scored = matched.join(F.broadcast(const), "k").withColumn("score", F.col("base") + F.col("m"))
    best = scored.groupBy("_fk").agg(
        F.max_by("k", F.struct("score", "k")).alias("predicted_kdkab"),
        F.max("score").alias("_top"),
        F.collect_list("score").alias("_all"))
    conf = F.exp(-F.log(F.aggregate("_all", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_top")))))
    best = best.select("_fk", "predicted_kdkab", conf.alias("confidence"))
    fallback = const.orderBy(F.col("n_k").desc(), F.col("k")).select("k").first()
    fallback = F.lit(fallback["k"] if fallback else None).cast("string")  # no district is large enough to learn from
    out = tuples.join(best, "_fk", "left").select(
        *FEATURES, F.coalesce("predicted_kdkab", fallback).alias("predicted_kdkab"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"))
    return out


def _join_back(rows: DataFrame, preds: DataFrame) -> DataFrame:
    f = features(rows)
    cond = [f[c].eqNullSafe(preds[c]) for c in FEATURES]
    j = f.join(preds, cond[0] & cond[1] & cond[2] & cond[3], "left")
    return j.select(*[f[c] for c in rows.columns], "predicted_kdkab", "confidence")


def impute_district_learned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "impute_district", table_path(data_dir, "biz_register"))
    reg = register(spark, data_dir)
    two = F.col("kdkab").rlike(r"^[0-9]{2}\z")
    sizes = reg.where(two).groupBy("kdkab").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= MIN_CLASS_ROWS)
    labelled = reg.join(sizes.select("kdkab"), "kdkab", "left_semi")
    holdout = F.pmod(F.xxhash64(F.coalesce("idsbr", F.lit(""))), F.lit(5)) == 0
    train_rows, test_rows = labelled.where(~holdout), labelled.where(holdout)
    counts, const = train(train_rows)
    scored = _join_back(test_rows.select("idsbr", "kdkab", "gc_username", "nmkec", "nmdesa", "longitude", "latitude"),
                        predict(test_rows, counts, const))
    acc = scored.agg(F.avg((F.col("predicted_kdkab") == F.col("kdkab")).cast("double")).alias("a"),
                     F.count(F.lit(1)).alias("n")).first()
    counts, const = train(labelled)
    counts.write.mode("overwrite").parquet(f"{out_dir}/model/counts")
    const.write.mode("overwrite").parquet(f"{out_dir}/model/classes")
    spark.createDataFrame([(json.dumps({"holdout_accuracy": acc["a"], "holdout_rows": acc["n"]}),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{out_dir}/metrics")
    target = reg.where(F.col("kdkab").isNull() | ~two)
    cols = ["idsbr", "kdkab", "gc_username", "nmkec", "nmdesa", "longitude", "latitude"]
    preds = _join_back(target.select(*cols), predict(target, counts, const)).select(
        "idsbr", "kdkab", "predicted_kdkab", "confidence")
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def holdout_accuracy(spark: SparkSession, out_dir: str) -> float:
    return json.loads(spark.read.text(f"{out_dir}/metrics").first()[0])["holdout_accuracy"]
