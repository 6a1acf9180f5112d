import pytest

from tablescope.plans.gate import NotReadyError, readiness, wait_until_ready
from tablescope.streaming import jobs as streams
from tablescope.streaming.changes import read_results


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_word_count_survives_restart(spark, scratch):
    landing, result, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    schema = "value string, file_name string, line_no bigint"
    _write(spark, [("a,b", "f1", 1), ("a", "f1", 2)], schema, f"{landing}/part1")
    # Files arrive in sub-folders; read them recursively.
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    first = {r.word: r["count"] for r in streams.stream_word_count(stream, result, checkpoint).collect()}
    assert first == {"a": 2, "b": 1}
    # Stop, new file arrives, restart from the same checkpoint: nothing lost or counted twice.
    _write(spark, [("b,,", "f2", 1), ("", "f2", 2)], schema, f"{landing}/part2")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    second = {r.word: r["count"] for r in streams.stream_word_count(stream, result, checkpoint).collect()}
    assert second == {"a": 2, "b": 2, "": 1}
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    third = {r.word: r["count"] for r in streams.stream_word_count(stream, result, checkpoint).collect()}
    assert third == second


def test_running_counts_averages_and_fill_rate(spark, scratch):
    landing = f"{scratch}/scores"
    schema = "name string, score double, loaded_at timestamp"
    _write(spark, [("x", 1.0, None), ("x", None, None), (None, 4.0, None)], schema, f"{landing}/b1")
    _write(spark, [("x", 3.0, None), ("y", float("nan"), None)], schema, f"{landing}/b2")

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)

    counts = {r.name: r.cnt for r in streams.stream_key_counts(stream(), f"{scratch}/c", f"{scratch}/cc").collect()}
    assert counts == {"x": 3, None: 1, "y": 1}
    means = {r.name: r.avg_score for r in streams.stream_key_average(stream(), f"{scratch}/a", f"{scratch}/ac").collect()}
    assert means["x"] == 2.0 and means[None] == 4.0 and means["y"] != means["y"]
    fill = {r.column_name: (r.total_num, r.unempty_num, r.saturation) for r in streams.stream_fill_rate(stream(), f"{scratch}/f", f"{scratch}/fc").collect()}
    assert fill == {"name": (5, 4, "80.0%"), "score": (5, 4, "80.0%"), "loaded_at": (5, 0, "0.0%")}


def test_stream_ingest_is_per_file_and_restartable(spark, scratch):
    landing, target, checkpoint = f"{scratch}/people", f"{scratch}/rows", f"{scratch}/cp"
    schema = "value string, file_name string, line_no bigint"
    # Made-up person lines for the test.
    _write(spark, [("ann 31", "a", 1), ("bob 4", "a", 2), ("bad", "b", 1), ("cy 2", "b", 2)], schema, f"{landing}/1")

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)

    rows = sorted(tuple(r) for r in streams.stream_ingest_people(stream(), target, checkpoint, rejected=f"{scratch}/rej").collect())
    assert rows == [("ann", 31), ("bob", 4)]
    _write(spark, [("dee 5", "c", 1)], schema, f"{landing}/2")
    rows = sorted(tuple(r) for r in streams.stream_ingest_people(stream(), target, checkpoint, rejected=f"{scratch}/rej").collect())
    assert rows == [("ann", 31), ("bob", 4), ("dee", 5)]
    assert [r.file_name for r in spark.read.parquet(f"{scratch}/rej").collect()] == ["b"]


def test_gate_ready_on_first_count(spark):
    df = spark.range(5)
    sleeps = []
    out = wait_until_ready(lambda: df, min_rows=3, interval=3, timeout=10, sleep=sleeps.append).first()
    assert (out.row_count, out.ready, sleeps) == (5, True, [])
    assert readiness(spark.range(2), 3).first().ready is False


def test_gate_waits_then_times_out(spark):
    now = [0.0]
    sleeps = []

    def sleep(s):
        sleeps.append(s)
        now[0] += s

    with pytest.raises(NotReadyError):
        wait_until_ready(lambda: spark.range(1), min_rows=3, interval=3, timeout=10, sleep=sleep, clock=lambda: now[0])
    assert sleeps == [3, 3, 3, 1]


def test_gate_sees_new_rows(spark, scratch):
    path = f"{scratch}/t"
    spark.range(1).write.parquet(path)

    def sleep(_):
        spark.range(5).write.mode("append").parquet(path)

    out = wait_until_ready(lambda: spark.read.parquet(path), min_rows=3, interval=3, timeout=100, sleep=sleep).first()
    assert out.row_count == 6


def test_gate_with_a_count_pushed_to_the_database(spark):
    from tablescope.plans.gate import jdbc_count

    url = "jdbc:derby:memory:gate;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    spark.range(4).write.jdbc(url, "landing", mode="overwrite", properties=props)
    out = wait_until_ready(lambda: jdbc_count(spark, url, "landing", props), min_rows=3, timeout=10, counted=True).first()
    assert (out.row_count, out.ready) == (4, True)


def test_continuous_stream_picks_up_new_files(spark, scratch):
    import threading
    import time

    landing, result, checkpoint = f"{scratch}/live", f"{scratch}/live_out", f"{scratch}/live_cp"
    schema = "value string, file_name string, line_no bigint"
    _write(spark, [("a,b", "f1", 1)], schema, f"{landing}/1")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    worker = threading.Thread(
        target=streams.stream_word_count, args=(stream, result, checkpoint), kwargs={"every": "1 second"}, daemon=True
    )
    worker.start()

    def counts():
        try:
            return {r.word: r["count"] for r in read_results(spark, result, ["word"]).collect()}
        except Exception:
            return {}

    deadline = time.time() + 120
    while counts() != {"a": 1, "b": 1} and time.time() < deadline:
        time.sleep(1)
    _write(spark, [("a", "f2", 1)], schema, f"{landing}/2")
    while counts() != {"a": 2, "b": 1} and time.time() < deadline:
        time.sleep(1)
    for query in spark.streams.active:
        query.stop()
    worker.join(60)
    assert counts() == {"a": 2, "b": 1}
