"""Streaming jobs: final state against DuckDB SQL, and restarts from the checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import DataFrame

from tests.conftest import as_bag
from titikcek.schema import DUMP_SCHEMA, SUBMISSION_SCHEMA
from titikcek.streaming import dumps as SD
from titikcek.streaming import submissions as SS

CASES = [
    ("stream_validate_submissions", SS.STREAM_VALIDATE_SUBMISSIONS_SQL),
    ("stream_anomaly_counts_by_district", SS.STREAM_ANOMALY_COUNTS_BY_DISTRICT_SQL),
    ("stream_hourly_officer_counts", SS.STREAM_HOURLY_OFFICER_COUNTS_SQL),
    ("stream_latest_submission", SS.STREAM_LATEST_SUBMISSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_final_state(spark, sf001, duck, name, sql):
    got = getattr(SS, name)(spark, sf001).collect()
    assert as_bag(got) == as_bag(duck.sql(sql).fetchall())


def test_restart_takes_each_batch_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="titikcek-stream-")
    SS.run_validate_submissions(spark, sf001, out)
    first = SS.read_append_table(spark, f"{out}/table", SS.FLAGGED_SCHEMA).count()
    SS.run_validate_submissions(spark, sf001, out)
    assert SS.read_append_table(spark, f"{out}/table", SS.FLAGGED_SCHEMA).count() == first


def test_ingest_holds_no_lines_in_memory(spark, tmp_path, monkeypatch):
    """Both kinds of line arrive without a copy of the parsed batch, which one task would have to read back whole."""
    rows = [("a.json", k, None, body) for k, body in enumerate(['{"idsbr": "1"}', '{"idsbr": "2', '{"idsbr": 3.0}'])]
    spark.createDataFrame(rows, DUMP_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/biz_dump.parquet")
    held = []
    for kind in {DataFrame, type(spark.range(1))}:
        for name in ("persist", "cache"):
            monkeypatch.setattr(kind, name, lambda df, *_: held.append(df) or df)
    SD.run_ingest(spark, f"{tmp_path}/biz_dump.parquet", f"{tmp_path}/out")
    staged = SD.read_append_table(spark, f"{tmp_path}/out/staged", SD.STAGED_SCHEMA).select("idsbr", "line_no").collect()
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").select("file_name", "line_no", "body").collect()
    assert sorted(map(tuple, staged)) == [("1", 0), ("3.0", 2)] and list(map(tuple, bad)) == [("a.json", 1, '{"idsbr": "2')]
    assert not held


def test_each_hourly_window_is_final_once(spark, sf001, duck, tmp_path):
    """Submissions in eight files by arrival, taken two at a time with a restart in between; then one more file out of order."""
    subs = spark.read.parquet(f"{sf001}/gc_submission.parquet").toPandas().sort_values("received_at", kind="stable")
    folder = tmp_path / "data/gc_submission.parquet"
    folder.mkdir(parents=True)
    (tmp_path / "data/sls_boundary.parquet").symlink_to(f"{sf001}/sls_boundary.parquet")
    early = subs.iloc[::50]
    rest = subs.drop(early.index)
    parts = [rest.iloc[len(rest) * k // 8:len(rest) * (k + 1) // 8] for k in range(8)] + [early]

    def add(numbers):
        for k in numbers:
            spark.createDataFrame(parts[k], SUBMISSION_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
            next((tmp_path / f"part{k}").glob("part-*.parquet")).rename(folder / f"{k}.parquet")
            os.utime(folder / f"{k}.parquet", (1e9 + k, 1e9 + k))

    out = str(tmp_path / "out")
    final = lambda: SS.read_append_table(spark, f"{out}/final", SS.HOURLY_SCHEMA)
    for numbers in (range(4), range(4, 8), [8]):
        add(numbers)
        SS.run_hourly_counts(spark, str(tmp_path / "data"), out, files_per_trigger=2)
        windows = final().groupBy("window_start", "gc_username").count()
        assert windows.count() > 100 and windows.where("count > 1").isEmpty()
    corrections = SS.read_append_table(spark, f"{out}/corrections", SS.HOURLY_SCHEMA)
    assert corrections.count() > 10
    parts = final().unionByName(corrections).unionByName(SS.read_version(spark, f"{out}/open", SS.HOURLY_SCHEMA))
    assert as_bag(SS._hourly_sum(parts).collect()) == as_bag(duck.sql(SS.STREAM_HOURLY_OFFICER_COUNTS_SQL).fetchall())
