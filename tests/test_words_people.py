from collections import Counter

import pytest

from tablescope.plans import people, words
from tablescope.sources.sinks import paths_overlap


def java_split(text, sep=","):
    if sep not in text:
        return [text]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = ["zanth,Zanth,ZANTH", "a,,b,,", ",a", ",,", "", " zanth ,zanth\t", "straße,STRASSE", "café,café", "zanth"]


def test_word_count_matches_brute_force(spark):
    df = spark.createDataFrame([(s,) for s in LINES] + [(None,)], "value string")
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    want = Counter(t for s in LINES for t in java_split(s))
    assert got == dict(want)


def test_word_count_sorted_order(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "value string")
    rows = [(r.word, r["count"]) for r in words.word_count_sorted(df).collect()]
    assert rows == sorted(rows, key=lambda x: (-x[1], x[0].encode("utf-8")))


def test_word_count_text_round_trip_and_overlap(spark, scratch):
    src, dst = f"{scratch}/lines", f"{scratch}/out"
    spark.createDataFrame([(s,) for s in LINES], "value string").write.text(src)
    got = {r.word: r["count"] for r in words.word_count_text(spark, src, dst).collect()}
    assert got == dict(Counter(t for s in LINES for t in java_split(s)))
    assert any(line.value == "(zanth,2)" for line in spark.read.text(dst).collect())
    with pytest.raises(ValueError):
        words.word_count_text(spark, src, f"{src}/nested")
    # A rerun replaces the output.
    words.word_count_text(spark, src, dst)
    assert spark.read.text(dst).count() == len(got)


def test_paths_overlap():
    assert paths_overlap("/a/b", "/a/b/c")
    assert paths_overlap("file:/a/b", "/a/b")
    assert not paths_overlap("/a/b", "/a/bc")
    assert not paths_overlap("hdfs://nn/a", "/a")


def test_word_count_columnar_reads_first_column_only(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([("a,b", 1), ("a", 2)], "value string, other int").write.parquet(src)
    out = words.word_count_columnar(spark, src, f"{scratch}/dst", "parquet")
    assert sorted((r.word, r["count"]) for r in out.collect()) == [("a", 2), ("b", 1)]
    plan = words.first_column(spark.read.parquet(src))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_value_count_missing_path_is_noop(spark, scratch):
    assert words.value_count_path(spark, f"{scratch}/nope", "parquet") is None
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id bigint, s string")
    got = sorted(((r.value, r["count"]) for r in words.value_count(df).collect()), key=str)
    assert got == [("1", 2), (None, 1)]


def test_split_to_rows(spark):
    df = spark.createDataFrame([("f", 1, " a , b,c,\t,"), ("f", 2, ""), ("f", 3, " , ")], "file_name string, line_no bigint, value string")
    rows = [(r.line_no, r.pos, r.word) for r in words.split_to_rows(df, r"\s*,\s*").orderBy("line_no", "pos").collect()]
    assert rows == [(1, 0, " a"), (1, 1, "b"), (1, 2, "c"), (2, 0, "")]
    assert words.split_to_rows(df, "([").count() == 0


def test_frequent_words_guarantees(spark):
    import random

    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(3000)]
    lines = []
    for _ in range(6000):
        toks = ["hot"] * rng.randint(0, 3) + ["warm"] * rng.randint(0, 1) + [rng.choice(vocab) for _ in range(4)]
        lines.append(",".join(toks))
    df = spark.createDataFrame([(s,) for s in lines], "value string").repartition(5)
    truth = Counter(t for s in lines for t in java_split(s))
    n = sum(truth.values())
    got = {r.word: r.approx_count for r in words.approx_frequent_words(df).collect()}
    for w, c in truth.items():
        if c >= 0.01 * n:
            assert w in got
    for w, c in got.items():
        assert truth[w] >= 0.005 * n
        assert abs(truth[w] - c) <= 0.001 * n


def test_approx_distinct_words_within_bound(spark):
    lines = [",".join(f"t{i * 7 + j}" for j in range(7)) for i in range(3000)]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    est = words.approx_distinct_words(df).first().approx_distinct
    assert abs(est - 21000) <= 0.05 * 21000


def test_ingest_rejects_whole_files(spark, scratch):
    # Made-up person lines for the test.
    lines = spark.createDataFrame(
        [("good", 1, "ann 31"), ("good", 2, "bob 40 x"), ("good", 2, "bob 40 x"), ("bad", 1, "cy 1"), ("bad", 2, "cy")],
        "file_name string, line_no bigint, value string",
    )
    rejected = people.ingest_people(lines, f"{scratch}/rows", "orc", quarantine=f"{scratch}/rejected")
    assert [r.file_name for r in rejected.collect()] == ["bad"]
    rows = sorted((r.name, r.age) for r in spark.read.orc(f"{scratch}/rows").collect())
    assert rows == [("ann", 31), ("bob", 40), ("bob", 40)]


def test_people_text_source(spark, scratch):
    folder = f"{scratch}/landing"
    spark.createDataFrame([("ann 3",), ("bo 4",)], "value string").coalesce(1).write.text(f"{folder}/a")
    spark.createDataFrame([("x",)], "value string").coalesce(1).write.text(f"{folder}/b")
    lines = people.read_people_text(spark, f"{folder}/*")
    rows, rejected = people.accepted_people(lines)
    assert sorted((r.name, r.age) for r in rows.collect()) == [("ann", 3), ("bo", 4)]
    assert rejected.count() == 1


JSON_CASES = [
    ('{"name":"ann","age":31,"timestamp":"2026-01-05 10:11:12"}', ("ann", 31, "2026-01-05T10:11:12")),
    ('{"age":31.0,"name":" b\\u00e9 ","timestamp":"2026-01-05T10:11:12Z"}', (" bé ", 31, "2026-01-05T10:11:12")),
    ('{"Name":"x","age":"31"}', (None, None, None)),
    ('{"name":12,"age":31.5,"timestamp":"2026-02-30 10:00:00"}', (None, None, None)),
    ('{"name":null,"age":null,"tags":["a"],"src":{"k":1}}', (None, None, None)),
    ('\t{"name":"tab", "age": 1e2}\r', ("tab", 100, None)),
]


def test_read_people_json(spark):
    bad = ["", "[1,2]", '{"name":"x"', "null", '"text"', '{"name":"a"} {"name":"b"}', '{"name":"a"},{"name":"b"}']
    data = [("f", i, s) for i, (s, _) in enumerate(JSON_CASES)] + [("f", 100 + i, s) for i, s in enumerate(bad)]
    df = spark.createDataFrame(data, "file_name string, line_no bigint, value string")
    rows, quarantine = people.read_people_json(df)
    got = {r.line_no: (r.name, r.age, r.ts.isoformat() if r.ts else None) for r in rows.collect()}
    assert got == {i: want for i, (_, want) in enumerate(JSON_CASES)}
    assert sorted(r.line_no for r in quarantine.collect()) == [100, 101, 102, 103, 104, 105, 106]
    upper = {r.line_no: r.name_upper for r in people.json_names_upper(df).collect()}
    assert upper[0] == "ANN" and upper[2] == "" and upper[1] == " BÉ "
    prof = {r.field_name: (r.total_num, r.unempty_num) for r in people.profile_json_people(df).collect()}
    assert prof == {"name": (6, 3), "age": (6, 3), "ts": (6, 2)}
