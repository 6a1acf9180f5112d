"""Repeated loads, gates over several tables, safe replacement of tables, and logs of changed keys."""

import datetime
import os

import pytest

from tablescope import commands, jobs
from tablescope.plans import people, words
from tablescope.plans.gate import NotReadyError, wait_for_tables
from tablescope.plans.people_loads import load_new_files, loaded_people, rejected_people_files
from tablescope.sources.tables import FolderTables
from tablescope.streaming import jobs as streams
from tablescope.streaming.changes import read_results, write_changes

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
LINES = "value string, file_name string, line_no bigint"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_loads_add_each_file_once_and_replace_a_broken_run(spark, scratch):
    target, ledger = f"{scratch}/people", f"{scratch}/ledger"
    # Made-up person lines for the test.
    first = [("ann 31", "x/d=20260102/a", 1), ("bob 4", "x/d=20260102/a", 2), ("bad", "x/d=20260102/b", 1), ("cy 2", "x/d=20260102/b", 2), ("dee +5 x", "loose", 1)]
    log = load_new_files(spark.createDataFrame(first, LINES), target, ledger)
    assert _rows(log.drop("load_no")) == [("20260102", 1, 1, 2, 3), (None, 1, 0, 1, 1)]
    assert _rows(loaded_people(spark, target).select("name", "age")) == [("ann", 31), ("bob", 4), ("dee", 5)]
    assert [tuple(r) for r in rejected_people_files(spark, ledger).collect()] == [("x/d=20260102/b", "20260102", 1, 1)]
    # The next run wrote its rows but stopped before its entry in the ledger.
    spark.createDataFrame([("half", 1, 1, "20260103")], "name string, age int, load_no int, load_day string").write.partitionBy("load_no", "load_day").mode("append").orc(target)
    more = spark.createDataFrame([*first, ("eve 9", "x/d=20260103/c", 1)], LINES)
    for _ in range(2):  # the second time nothing is new
        log = load_new_files(more, target, ledger)
        assert _rows(log) == [(0, "20260102", 1, 1, 2, 3), (0, None, 1, 0, 1, 1), (1, "20260103", 1, 0, 1, 4)]
        assert _rows(loaded_people(spark, target).select("name", "age")) == [("ann", 31), ("bob", 4), ("dee", 5), ("eve", 9)]


def test_first_load_without_a_good_file(spark, scratch):
    log = load_new_files(spark.createDataFrame([("bad", "f", 1)], LINES), f"{scratch}/t", f"{scratch}/l")
    assert _rows(log) == [(0, None, 0, 1, 0, 0)]
    assert loaded_people(spark, f"{scratch}/t").count() == 0


def test_gate_waits_for_all_tables_in_one_round(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/a.parquet")
    now = [0.0]

    def sleep(seconds):
        now[0] += seconds
        if now[0] == 3:
            spark.range(2).write.parquet(f"{scratch}/b")

    source = FolderTables(spark, scratch)
    out = wait_for_tables(spark, source, {"a": 3, "b": 2}, 3, 60, sleep, lambda: now[0])
    assert _rows(out) == [("a", 5, True), ("b", 2, True)] and now == [3.0]
    with pytest.raises(NotReadyError, match="b has 2 of 9 rows, c has 0 of 1 rows"):
        wait_for_tables(spark, source, {"a": 3, "b": 9, "c": 1}, 3, 7, sleep, lambda: now[0])


def test_changed_keys_are_logged_and_merged(spark, scratch):
    write, path, want = write_changes(f"{scratch}/log", ["k"]), f"{scratch}/log", {}
    for batch in range(6):
        rows = {None if k == 0 else k: batch * 10 + k for k in range(batch % 4 + 1)}
        want |= rows
        for _ in range(2):  # a repeated batch changes nothing
            write(spark.createDataFrame(list(rows.items()), "k int, n long"), batch)
        assert {r.k: r.n for r in read_results(spark, path, ["k"]).collect()} == want
        assert spark.read.parquet(f"{path}/changes/batch={batch}").count() == len(rows)
    assert len(os.listdir(f"{path}/state")) > 1
    assert read_results(spark, f"{scratch}/none", ["k"], "k int, n long").count() == 0


def test_streams_leave_similar_tables_alone_and_read_folders(spark, scratch):
    schema = "name string, score double, recorded_at timestamp_ntz, loaded_at timestamp_ntz"
    day = datetime.datetime(2026, 1, 2, 12)
    rows = [("a", 1.0, day, day - datetime.timedelta(seconds=1)), ("a", 1.0, day, day + datetime.timedelta(hours=24)), ("a", 1.0, day, day + datetime.timedelta(hours=47)), ("b", 1.0, None, day)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/score_rows")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/score_rows_archive.parquet")
    assert _rows(jobs.streaming_name_counts(spark, scratch)) == [("a", 3), ("b", 1)]
    assert _rows(jobs.streaming_score_arrivals(spark, scratch)) == [(None, None, 1), (day.date(), -1, 1), (day.date(), 1, 2)]


def test_a_file_split_over_batches_is_judged_whole(spark, scratch):
    # Made-up person lines; file b turns bad, and file c good, only in the second batch.
    def stream():
        return spark.readStream.schema(LINES).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")

    def load():
        return _rows(streams.stream_ingest_people(stream(), f"{scratch}/rows", f"{scratch}/cp"))

    spark.createDataFrame([("bad", "a", 1)], LINES).write.parquet(f"{scratch}/in/1")
    assert load() == []
    spark.createDataFrame([("ann 1", "b", 1), ("late 2", "a", 2)], LINES).write.parquet(f"{scratch}/in/2")
    assert load() == [("ann", 1)]
    spark.createDataFrame([("bad", "b", 2), ("cy 3", "c", 1)], LINES).write.parquet(f"{scratch}/in/3")
    assert load() == [("cy", 3)]


def test_commands(spark, scratch, capsys):
    spark.range(5).write.parquet(f"{scratch}/a.parquet")
    assert commands.main(["gate", "--table", "a=5", "--folder", scratch, "--timeout", "1"]) == 0
    os.makedirs(f"{scratch}/landing/d=20260101")
    with open(f"{scratch}/landing/d=20260101/p.txt", "w", encoding="utf-8") as file:
        file.write("ann 31\nbob 4\n")  # made up for the test
    assert commands.main(["load-people", f"{scratch}/landing", f"{scratch}/people", f"{scratch}/ledger"]) == 0
    assert "20260101" in capsys.readouterr().out
    assert set(commands.COMMANDS) == set(commands.parser()._subparsers._group_actions[0].choices)


def test_text_lines_end_at_line_feeds_only(spark, scratch):
    # Made-up lines for the test.
    os.makedirs(f"{scratch}/text/file_name=f%3A1")
    with open(f"{scratch}/text/file_name=f%3A1/p.txt", "wb") as file:
        file.write(b"a\rb,c\nann 31\r\n")
    counts = words.word_count_text(spark, f"{scratch}/text", f"{scratch}/counts")
    assert _rows(counts) == [("a\rb", 1), ("ann 31\r", 1), ("c", 1)]
    rejected = people.ingest_people_files(spark, f"{scratch}/text", f"{scratch}/rows")
    assert [(r.file_name, r.bad_lines) for r in rejected.collect()] == [("f:1", 2)]
