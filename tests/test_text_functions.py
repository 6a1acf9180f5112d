import pytest
from pyspark.sql import functions as F

from tablescope.functions.strings import append_suffix, to_upper
from tablescope.functions.text import explode_pairs, parse_name_age, split_tokens


def java_split(text: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty tokens dropped, no match gives the input."""
    if sep not in text:
        return [text]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


SPLIT_CASES = ["a,,b,,", ",a", ",,", "", "a", "a,b", " zanth , x\t", "ß,SS,", "中文,,", ",", "a,,,"]


def test_split_tokens_matches_jvm_rules(spark):
    df = spark.createDataFrame([(s,) for s in SPLIT_CASES] + [(None,)], "value string")
    rows = df.select("value", split_tokens("value", ",").alias("t")).collect()
    for r in rows:
        if r.value is None:
            assert r.t is None
        else:
            assert r.t == java_split(r.value, ","), r.value


def test_split_tokens_examples(spark):
    df = spark.createDataFrame([("a,,b,,",), (",a",), (",,",), ("",)], "value string")
    got = [r.t for r in df.select(split_tokens("value").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""]]


def test_split_tokens_regex(spark):
    df = spark.createDataFrame([("a , b,c ,",), (" , ",), ("x",)], "value string")
    got = [r.t for r in df.select(split_tokens("value", r"\s*,\s*", regex=True).alias("t")).collect()]
    assert got == [["a", "b", "c"], [], ["x"]]


def test_literal_pattern_escapes_regex_characters(spark):
    df = spark.createDataFrame([("a.b|c",)], "value string")
    assert df.select(split_tokens("value", ".").alias("t")).first().t == ["a", "b|c"]
    assert df.select(split_tokens("value", "|").alias("t")).first().t == ["a.b", "c"]


@pytest.mark.parametrize(
    "text,pairs",
    [
        ("a:1;a:2;", [("a", "1"), ("a", "2")]),
        ("k", [("k", None)]),
        ("k:", [("k", None)]),
        ("k:v:z", [("k", "v")]),
        (":v", [("", "v")]),
        (":", [(None, None)]),
        ("", [("", None)]),
        (";;", []),
        ("a:1;;b:2", [("a", "1"), ("", None), ("b", "2")]),
    ],
)
def test_explode_pairs(spark, text, pairs):
    df = spark.createDataFrame([(text,)], "s string")
    got = [(r.col1, r.col2) for r in df.select(F.inline(explode_pairs("s"))).collect()]
    assert got == pairs


def test_explode_pairs_null_gives_no_rows(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(F.inline(explode_pairs("s"))).count() == 0


@pytest.mark.parametrize(
    "line,expected",
    [
        ("ann 31 extra", ("ann", 31, None)),
        ("ann 31", ("ann", 31, None)),
        ("ann +7", ("ann", 7, None)),
        ("ann -7 ", ("ann", -7, None)),
        ("ann", (None, None, "missing_age")),
        ("ann ", (None, None, "missing_age")),
        ("", (None, None, "missing_age")),
        ("ann\t31", (None, None, "missing_age")),
        ("ann x", (None, None, "bad_age")),
        ("ann 1.5", (None, None, "bad_age")),
        ("ann  31", (None, None, "bad_age")),
        (" ann 31", (None, None, "bad_age")),
        ("ann 2147483648", (None, None, "bad_age")),
        ("ann 2147483647", ("ann", 2147483647, None)),
        ("ann ３１", (None, None, "bad_age")),
    ],
)
def test_parse_name_age(spark, line, expected):
    df = spark.createDataFrame([(line,)], "value string")
    r = df.select(parse_name_age("value").alias("p")).select("p.*").first()
    assert (r.name, r.age, r.error) == expected


def test_upper_and_suffix_null_rules(spark):
    df = spark.createDataFrame([("straße",), ("",), (None,), (" kestrel 中",)], "s string")
    rows = df.select(to_upper("s").alias("u"), append_suffix("s", "_ok").alias("x")).collect()
    assert [(r.u, r.x) for r in rows] == [
        ("STRASSE", "straße_ok"),
        ("", "_ok"),
        ("", None),
        (" KESTREL 中", " kestrel 中_ok"),
    ]


def test_split_tokens_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet=st.sampled_from(list("ab, ,\t")), max_size=12))
    def collect(s):
        samples.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "value string")
    for r in df.select("value", split_tokens("value").alias("t")).collect():
        assert r.t == java_split(r.value, ","), repr(r.value)


def test_sql_table_functions_match_columns(spark):
    from tablescope.functions.registry import register_kv_pairs, register_split_rows

    register_split_rows(spark)
    register_kv_pairs(spark)
    for text in ["a,,b,,", ",a", ",,", "", "a"]:
        got = [r.word for r in spark.sql("SELECT * FROM split_rows(:t, ',') ORDER BY pos", args={"t": text}).collect()]
        assert got == java_split(text, ","), text
    got = [(r.col1, r.col2) for r in spark.sql("SELECT * FROM kv_pairs('a:1;a:2;;k:;:v;:;k:v:z')").collect()]
    assert got == [("a", "1"), ("a", "2"), ("", None), ("k", None), ("", "v"), (None, None), ("k", "v")]
    spark.createDataFrame([(1, "x:1;y"), (2, None)], "id int, s string").createOrReplaceTempView("kv_input")
    rows = spark.sql("SELECT i.id, p.col1, p.col2 FROM kv_input i, LATERAL kv_pairs(i.s) p").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "x", "1"), (1, "y", None)]
