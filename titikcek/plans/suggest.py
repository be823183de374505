"""Industry codes for businesses whose activity text has none, learned from those that have one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titikcek.functions.text import WHITESPACE_CLASS
from titikcek.plans.pipeline import register
from titikcek.session import job_dir, table_path
from titikcek.sinks.tables import stage

#: Columns of hashed words. The model has one number for each of them and each code, of which the classification has under 2,000.
WORD_COLUMNS = 4096
#: Businesses are dealt into this many parts: one tests the model, one tells how sure it may be, and it learns from the others.
FOLDS = 5


def stated_code() -> Column:
    """The first five digits after ``KBLI:``, in any case; null if the activity text has none."""
    found = F.regexp_extract("kegiatan_usaha", f"(?i)KBLI:[{WHITESPACE_CLASS}]*([0-9]{{5}})", 1)
    return F.when(found != "", found)


def with_words(businesses: DataFrame) -> DataFrame:
    """Adds ``words``: those of the name and of the activity, kept apart. Digits are left out, so that no code gives itself away."""
    def words(column: str, mark: str) -> Column:
        found = F.split(F.regexp_replace(F.lower(F.coalesce(column, F.lit(""))), "kbli", " "), r"[^\p{L}]+")
        return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))

    return businesses.withColumn("words", F.concat(words("nama_usaha", "n:"), words("kegiatan_usaha", "a:")))


def _or_all(part: DataFrame, whole: DataFrame) -> DataFrame:
    return whole if part.isEmpty() else part


def learn_codes(coded: DataFrame) -> PipelineModel:
    """A naive Bayes model that gives ``suggested_kbli`` and ``probability`` from ``words``."""
    codes = StringIndexer(inputCol="code", outputCol="label").fit(coded)
    count = HashingTF(numFeatures=WORD_COLUMNS, inputCol="words", outputCol="features")
    bayes = NaiveBayes().fit(count.transform(codes.transform(coded)))
    return PipelineModel([count, bayes, IndexToString(inputCol="prediction", outputCol="suggested_kbli", labels=codes.labels)])


def suggest(businesses: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(businesses).withColumn("claimed", F.array_max(vector_to_array("probability"))).drop(
        "features", "rawPrediction", "probability", "prediction")


def learn_confidence(suggested: DataFrame) -> IsotonicRegressionModel:
    """How often suggestions are right, by the probability that the model claims; naive Bayes is far too sure of itself."""
    right = (F.col("suggested_kbli") == F.col("code")).cast("double")
    steps = suggested.groupBy(F.round("claimed", 2).alias("claimed")).agg(F.avg(right).alias("right"), F.count(F.lit(1)).cast("double").alias("n"))
    return IsotonicRegression(featuresCol="claimed", labelCol="right", weightCol="n", predictionCol="confidence").fit(steps)


def suggest_kbli(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model, its report on held-out businesses and the suggestions; returns the suggestions.

    The report has ``businesses``, ``share_right``, ``mean_confidence`` and ``share_most_frequent``: how often the most
    frequent code would be right. A register without any code gets null suggestions with a confidence of 0.
    """
    out_dir = out_dir or job_dir(spark, "kbli_suggestions", table_path(data_dir, "biz_register"))
    rows = with_words(register(spark, data_dir).select("idsbr", "nama_usaha", "kegiatan_usaha")).withColumn("code", stated_code())
    targets, coded = rows.where("code IS NULL"), rows.where("code IS NOT NULL")
    kept = ["idsbr", "kegiatan_usaha", "suggested_kbli", "confidence"]
    if coded.isEmpty():
        return stage(spark, targets.select(*kept[:2], F.lit(None).cast("string").alias(kept[2]), F.lit(0.0).alias(kept[3])), f"{out_dir}/suggestions")

    fold = F.pmod(F.xxhash64("idsbr"), F.lit(FOLDS))
    model = learn_codes(_or_all(coded.where(fold > 1), coded))
    confidence = learn_confidence(suggest(_or_all(coded.where(fold == 1), coded), model))
    model.write().overwrite().save(f"{out_dir}/model/codes")
    confidence.write().overwrite().save(f"{out_dir}/model/confidence")

    tested = confidence.transform(suggest(coded.where(fold == 0), model))
    right = lambda guess: F.avg((guess == F.col("code")).cast("double"))
    stage(spark, tested.agg(
        F.count(F.lit(1)).alias("businesses"), right(F.col("suggested_kbli")).alias("share_right"), F.avg("confidence").alias("mean_confidence"),
        right(F.lit(model.stages[-1].getLabels()[0])).alias("share_most_frequent")), f"{out_dir}/report")
    return stage(spark, confidence.transform(suggest(targets, model)).select(kept), f"{out_dir}/suggestions")
