"""Streams pick up files that arrive later, and tables stored as folders."""

import datetime
import glob
import os

import pytest

from tablescope import jobs
from tablescope.session import job_dir


def _lines(spark, values, path):
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.parquet(path)


def test_later_files_are_counted(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _lines(spark, ["a,b"], f"{landing}/word_lines.parquet")
    assert {tuple(r) for r in jobs.streaming_word_count(spark, landing).collect()} == {("a", 1), ("b", 1)}
    _lines(spark, ["b,c"], f"{landing}/word_lines_2.parquet")
    assert {tuple(r) for r in jobs.streaming_word_count(spark, landing).collect()} == {("a", 1), ("b", 2), ("c", 1)}


def _scores(spark, folder, files):
    schema = "name string, score double, recorded_at timestamp_ntz, loaded_at timestamp_ntz"
    day = datetime.datetime(2026, 1, 1)
    for k in range(files):
        rows = [("a", float(k), day, day + datetime.timedelta(days=k)), (f"n{k}", None, day, day)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/score_rows")


@pytest.mark.parametrize("job, expected", [
    ("streaming_name_counts", {("a", 5), *((f"n{k}", 1) for k in range(5))}),
    ("streaming_score_average", {("a", 2.0), *((f"n{k}", None) for k in range(5))}),
    ("streaming_score_arrivals", {(datetime.date(2026, 1, 1), k, 6 if k == 0 else 1) for k in range(5)}),
])
def test_small_files_share_a_batch(spark, scratch, monkeypatch, job, expected):
    _scores(spark, scratch, 5)
    assert {tuple(r) for r in getattr(jobs, job)(spark, scratch).collect()} == expected
    assert len(glob.glob(f"{job_dir(spark, job, scratch)}/checkpoint/commits/[0-9]*")) == 1
    # Smaller batches give the same result.
    monkeypatch.setattr(jobs, "STREAM_BATCH_BYTES", 1)
    again = os.path.join(scratch, "again")
    _scores(spark, again, 5)
    assert {tuple(r) for r in getattr(jobs, job)(spark, again).collect()} == expected
    assert len(glob.glob(f"{job_dir(spark, job, again)}/checkpoint/commits/[0-9]*")) == 5
