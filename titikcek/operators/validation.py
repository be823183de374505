"""The location check: which register rows are anomalous, and why.

The rule, applied to the staged register:

* a row is *checkable* when ``gcs_result = '1'`` and
  ``latlong_status_gc = 'valid'`` (exact text);
* each checkable row is joined to every boundary feature strictly containing
  its ground-check point, giving one ``outside = false`` result per feature,
  or one ``outside = true`` result when none contains it;
* results are attached back to the register by ``idsbr`` (every register row
  repeats once per result of its id), and ``vflag_006`` is set from them:
  survey found and outside -> outside label, survey found and no result ->
  invalid-status label, otherwise ``sesuai``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titikcek.functions.coords import parse_coord, strict_coord_is_bad
from titikcek.operators.spatial import prepare_features, spatial_join_within
from titikcek.schema import (
    CHECK_RESULT, CHECK_STATUS, FLAG_COLUMN, LABEL_INVALID, LABEL_OK, LABEL_OUTSIDE, REGISTER_COLUMNS,
)


class StrictCoordinateError(ValueError):
    """A checkable row carries coordinate text that is not a plain decimal number."""


def is_checkable(result: str = "gcs_result", status: str = "latlong_status_gc") -> Column:
    return (F.col(result) == CHECK_RESULT) & (F.col(status) == CHECK_STATUS)


def checkable_records(register: DataFrame) -> DataFrame:
    """Register rows subject to the location check, repeats kept."""
    return register.where(is_checkable())


def assert_strict_coordinates(register: DataFrame) -> None:
    """Raise :class:`StrictCoordinateError` if a checkable row has non-decimal coordinate text."""
    bad = (
        checkable_records(register)
        .where(strict_coord_is_bad("latitude_gc") | strict_coord_is_bad("longitude_gc"))
        .select("idsbr", "latitude_gc", "longitude_gc")
        .limit(1)
        .collect()
    )
    if bad:
        r = bad[0]
        raise StrictCoordinateError(
            f"checkable row idsbr={r['idsbr']!r} has coordinates "
            f"latitude_gc={r['latitude_gc']!r} longitude_gc={r['longitude_gc']!r}"
        )


def checkable_points(register: DataFrame) -> DataFrame:
    """``idsbr, lon, lat`` of every checkable row (comma accepted as decimal point)."""
    return checkable_records(register).select(
        "idsbr",
        parse_coord("longitude_gc").alias("lon"),
        parse_coord("latitude_gc").alias("lat"),
    )


def points_in_villages(register: DataFrame, features: DataFrame, **join_opts) -> DataFrame:
    """Every (checkable point, containing feature) pair; unmatched points once with null ids.

    ``features`` comes from :func:`prepare_features`.
    """
    return spatial_join_within(checkable_points(register), features, how="left", **join_opts)


def points_outside(matches: DataFrame) -> DataFrame:
    """Reduce point matches to ``idsbr, outside`` (outside = no containing feature)."""
    return matches.select("idsbr", F.col("iddesa").isNull().alias("outside"))


def attach_spatial_result(register: DataFrame, outside: DataFrame) -> DataFrame:
    """Left join of the register with ``(idsbr, outside)`` results on ``idsbr``.

    Results are counted per id before the join, so the shuffled result side
    holds one row per id, and the fan-out (one copy of a register row per
    result) is rebuilt after the join. Register rows with a null id never
    match; they get a unique join key so they do not pile up in one task.
    """
    counts = (
        outside.where(F.col("idsbr").isNotNull())
        .groupBy(F.col("idsbr").alias("_rid"))
        .agg(
            F.count_if(F.col("outside")).alias("_n_out"),
            F.count_if(~F.col("outside")).alias("_n_in"),
        )
    )
    cols = register.columns
    keyed = register.withColumn(
        "_key",
        F.coalesce(F.col("idsbr"), F.concat(F.lit("\u0000"), F.monotonically_increasing_id())),
    )
    joined = keyed.join(counts, keyed["_key"] == counts["_rid"], "left")
    results = F.when(
        F.col("_rid").isNotNull(),
        F.concat(
            F.array_repeat(F.lit(True), F.col("_n_out").cast("int")),
            F.array_repeat(F.lit(False), F.col("_n_in").cast("int")),
        ),
    )
    return joined.select(*[keyed[c] for c in cols], F.explode_outer(results).alias("outside"))


def flag_location(df: DataFrame, outside_col: str = "outside") -> DataFrame:
    """Set ``vflag_006`` from the survey outcome and the attached result; drop the result."""
    found = F.col("gcs_result") == CHECK_RESULT
    outside = F.col(outside_col)
    flag = (
        F.when(found & (outside == F.lit(True)), F.lit(LABEL_OUTSIDE))
        .when(found & outside.isNull(), F.lit(LABEL_INVALID))
        .otherwise(F.lit(LABEL_OK))
    )
    return df.withColumn(FLAG_COLUMN, flag).drop(outside_col)


def validate_register(
    register: DataFrame,
    boundaries: DataFrame,
    strict: bool = False,
    extra: list[str] | None = None,
    **join_opts,
) -> DataFrame:
    """The whole check: the register's 33 columns (plus ``extra`` ones) and ``vflag_006``.

    With ``strict`` the check first fails with :class:`StrictCoordinateError`
    when a checkable row has coordinate text other than a plain decimal.
    """
    register = register.select(*REGISTER_COLUMNS, *(extra or []))
    if strict:
        assert_strict_coordinates(register)
    features = prepare_features(boundaries)
    matches = points_in_villages(register, features, **join_opts)
    attached = attach_spatial_result(register, points_outside(matches))
    return flag_location(attached)


def anomalies(flagged: DataFrame) -> DataFrame:
    """Flagged rows that failed the check (``vflag_006`` other than ``sesuai``)."""
    return flagged.where(F.col(FLAG_COLUMN) != LABEL_OK)


def result_counts(register: DataFrame, boundaries: DataFrame, **join_opts) -> DataFrame:
    """Per id: how many outside (``n_out``) and inside (``n_in``) results its checkable rows got."""
    features = prepare_features(boundaries)
    matches = points_in_villages(register.select(*REGISTER_COLUMNS), features, **join_opts)
    return (
        points_outside(matches).where(F.col("idsbr").isNotNull())
        .groupBy("idsbr")
        .agg(F.count_if(F.col("outside")).alias("n_out"), F.count_if(~F.col("outside")).alias("n_in"))
    )


def with_row_anomaly(register: DataFrame, boundaries: DataFrame, **join_opts) -> DataFrame:
    """Register rows (no fan-out) with ``any_anomaly``: some flagged copy of the row fails the check.

    A row's flagged copies share its ``gcs_result`` and take the results of
    its id, so the row fails when the survey found it and its id has an
    outside result or no result at all.
    """
    counts = result_counts(register, boundaries, **join_opts).select(
        F.col("idsbr").alias("_rid"), "n_out")
    cols = register.columns
    keyed = register.withColumn(
        "_key", F.coalesce(F.col("idsbr"), F.concat(F.lit("\u0000"), F.monotonically_increasing_id())))
    joined = keyed.join(counts, keyed["_key"] == counts["_rid"], "left")
    bad = (F.col("gcs_result") == CHECK_RESULT) & (F.col("_rid").isNull() | (F.col("n_out") > 0))
    return joined.select(*[keyed[c] for c in cols], F.coalesce(bad, F.lit(False)).alias("any_anomaly"))
