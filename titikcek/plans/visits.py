"""The officers' way: visits to businesses from the GPS log, and submissions too far apart for the time between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titikcek.functions.coords import in_lat_range, in_lon_range, parse_coord
from titikcek.functions.geo import haversine_m
from titikcek.operators.spatial import prepare_features, spatial_join_within
from titikcek.operators.successive import successive_pairs, time_slice
from titikcek.plans.pipeline import boundaries
from titikcek.plans.submissions import submissions
from titikcek.session import read_table

#: A visit ends where no fix follows within this time; submissions up to this time after it still belong to it.
BREAK_MINUTES = 15
#: Distance in metres that needs no time, and the fastest travel in metres a second (100 km/h).
FREE_M = 1000.0
FASTEST_M_S = 100 / 3.6

_VISITED = ["gc_username", "idsbr"]


def _begins(start: str, earlier_end: Column) -> Column:
    """1 where a visit begins, as the fix before it is missing or too long ago; else 0."""
    gap = F.unix_micros(start) - F.unix_micros(earlier_end)
    return F.when(gap <= BREAK_MINUTES * 60_000_000, 0).otherwise(1)


def _metres(a: str, b: str) -> Column:
    """Distance between two places; 0 if either is missing."""
    return F.coalesce(haversine_m(*(F.col(f"{p}.{c}") for p in (a, b) for c in ("longitude", "latitude"))), F.lit(0.0))


def _place_before(place: str, *keys: str, order: list[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(place, ignorenulls=True).over(window)


def visits(fixes: DataFrame) -> DataFrame:
    """``gc_username, idsbr, visit_start, visit_end, fix_count, path_m`` of each visit; rows with one ``fix_id`` count once.

    Fixes become parts of visits within each hour, and parts are then joined across hours. So a site that is logged all
    day spreads over many tasks, and what is ordered as a whole has a few rows an hour. Fixes without a time are no part of a visit.
    """
    usable = in_lon_range("longitude") & in_lat_range("latitude")
    place = F.when(usable, F.struct("fixed_at", "fix_id", "longitude", "latitude"))
    rows = fixes.where("fixed_at IS NOT NULL").dropDuplicates(["fix_id"]).select(
        *_VISITED, "fixed_at", "fix_id", place.alias("place"), time_slice("fixed_at").alias("slice"))
    order = ["fixed_at", "fix_id"]
    hour = Window.partitionBy(*_VISITED, "slice").orderBy(*order)
    rows = rows.withColumn("begins", _begins("fixed_at", F.lag("fixed_at").over(hour))).withColumn("part", F.sum("begins").over(hour))
    rows = rows.withColumn("before", _place_before("place", *_VISITED, "slice", "part", order=order))
    parts = rows.groupBy(*_VISITED, "slice", "part").agg(
        F.min("fixed_at").alias("start"), F.max("fixed_at").alias("end"), F.count(F.lit(1)).alias("fixes"),
        F.sum(_metres("before", "place")).alias("path"), F.min("place").alias("first"), F.max("place").alias("last"))
    whole = Window.partitionBy(*_VISITED).orderBy("start")
    parts = parts.withColumn("begins", _begins("start", F.lag("end").over(whole))).withColumn("visit", F.sum("begins").over(whole))
    parts = parts.withColumn("before", _place_before("last", *_VISITED, "visit", order=["start"]))
    return parts.groupBy(*_VISITED, "visit").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("fixes").alias("fix_count"),
        F.sum(F.col("path") + _metres("before", "first")).alias("path_m")).drop("visit")


def count_submissions(visited: DataFrame, subs: DataFrame) -> DataFrame:
    """``visited`` with ``submission_count``: submissions of the officer and business from the start of a visit to 15 minutes after it."""
    until = F.col("visit_end") + F.expr(f"INTERVAL {BREAK_MINUTES} MINUTES")
    asked = visited.withColumn("until", until).withColumn("slice", F.explode(F.sequence(time_slice("visit_start"), time_slice("until"))))
    sent = subs.select(*[F.col(c).alias(f"_{c}") for c in _VISITED], "submitted_at", time_slice("submitted_at").alias("_slice"))
    same = [F.col(c) == F.col(f"_{c}") for c in (*_VISITED, "slice")]
    found = asked.join(sent, [*same, F.col("submitted_at").between(F.col("visit_start"), F.col("until"))], "left")
    return found.groupBy(*visited.columns).agg(F.count("submitted_at").alias("submission_count"))


def field_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each officer stayed at each business, how far they walked there, and what they submitted."""
    return count_submissions(visits(read_table(spark, data_dir, "gc_track")), submissions(spark, data_dir))


def too_fast(points: DataFrame) -> DataFrame:
    """Successive submissions of an officer that are farther apart than the time between them allows.

    ``points`` has ``gc_username, submitted_at, submission_id, lon, lat``, one row for each submission.
    """
    pairs = successive_pairs(points, ["gc_username"], ["submitted_at", "submission_id"]).select(
        "gc_username", F.col("earlier.submission_id").alias("from_submission_id"), F.col("later.submission_id").alias("to_submission_id"),
        ((F.unix_micros("later.submitted_at") - F.unix_micros("earlier.submitted_at")) / 1e6).alias("elapsed_s"),
        haversine_m(*(F.col(f"{p}.{c}") for p in ("earlier", "later") for c in ("lon", "lat"))).alias("distance_m"))
    return pairs.where(F.col("distance_m") > FREE_M + FASTEST_M_S * F.col("elapsed_s"))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signs of shared accounts or invented surveys; submissions off the map are left out, as their positions are mistyped."""
    points = read_table(spark, data_dir, "gc_submission").select(
        "gc_username", "submitted_at", "submission_id", parse_coord("longitude_gc").alias("lon"), parse_coord("latitude_gc").alias("lat"))
    on_map = spatial_join_within(points, prepare_features(boundaries(spark, data_dir)), how="inner").select(points.columns)
    return too_fast(on_map.dropDuplicates(["submission_id"]))  # client retries, and areas that overlap


FIELD_VISITS_SQL = """
WITH fixes AS (SELECT DISTINCT ON (fix_id) * FROM gc_track ORDER BY fix_id),
subs AS (SELECT DISTINCT ON (submission_id) * FROM gc_submission ORDER BY submission_id),
marked AS (
  SELECT *, CASE WHEN epoch_us(fixed_at) - epoch_us(lag(fixed_at) OVER w) <= 900000000 THEN 0 ELSE 1 END AS begins
  FROM fixes WINDOW w AS (PARTITION BY gc_username, idsbr ORDER BY fixed_at, fix_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY gc_username, idsbr ORDER BY fixed_at, fix_id) AS visit FROM marked),
located AS (
  SELECT *, lag(longitude) OVER w AS lon0, lag(latitude) OVER w AS lat0
  FROM numbered WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
  WINDOW w AS (PARTITION BY gc_username, idsbr, visit ORDER BY fixed_at, fix_id)),
paths AS (
  SELECT gc_username, idsbr, visit, sum(2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2)))))
    FILTER (lon0 IS NOT NULL) AS path_m
  FROM located GROUP BY ALL),
visits AS (
  SELECT gc_username, idsbr, visit, min(fixed_at) AS visit_start, max(fixed_at) AS visit_end, count(*) AS fix_count
  FROM numbered GROUP BY ALL)
SELECT v.gc_username, v.idsbr, visit_start, visit_end, fix_count, coalesce(path_m, 0) AS path_m, count(s.submission_id) AS submission_count
FROM visits v LEFT JOIN paths p ON p.gc_username = v.gc_username AND p.idsbr = v.idsbr AND p.visit = v.visit
LEFT JOIN subs s ON s.gc_username = v.gc_username AND s.idsbr = v.idsbr AND submitted_at BETWEEN visit_start AND visit_end + INTERVAL 15 MINUTE
GROUP BY ALL"""
