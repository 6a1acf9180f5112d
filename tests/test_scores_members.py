import math

import pytest
from pyspark.sql import functions as F

from tablescope.functions import udaf
from tablescope.functions.registry import register_builtin_functions, register_table_function
from tablescope.functions.udaf import Aggregator, Average, aggregate, register_aggregator
from tablescope.plans import members, scores

NAN = float("nan")
SCORES = [
    ("Kestrel Amundo", 80.0, "math"),
    ("Kestrel Amundo", None, "Math"),
    (" kestrel amundo", 70.0, "math"),
    ("KESTREL AMUNDO", -1.0, None),
    ("", 10.0, "art"),
    (None, 20.0, "art"),
    (None, None, "art"),
    ("nan", NAN, "math"),
    ("nan", 5.0, "math"),
    ("none", None, None),
]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(SCORES, "name string, score double, subject string")


def test_name_score_summary_semantics(feed):
    rows = {r.name: r for r in scores.name_score_summary(feed).collect()}
    assert (rows["Kestrel Amundo"].row_count, rows["Kestrel Amundo"].score_count) == (2, 1)
    assert math.isnan(rows["nan"].avg_score) and math.isnan(rows["nan"].max_score) and rows["nan"].min_score == 5.0
    assert rows["none"].avg_score is None and rows["none"].min_score is None
    assert (rows[None].row_count, rows[None].score_count, rows[None].avg_score) == (2, 1, 20.0)


def test_name_counts_and_case_folding(feed):
    counts = {r.name: r.cnt for r in scores.name_counts(feed).collect()}
    assert counts["Kestrel Amundo"] == 2 and counts[None] == 2 and counts[""] == 1
    folded = {r.name_upper: r.cnt for r in scores.name_counts_ignore_case(feed).collect()}
    assert folded["KESTREL AMUNDO"] == 3 and folded[" KESTREL AMUNDO"] == 1


class Spread(Aggregator):
    """A made-up user aggregate: max minus min of non-NULL values."""

    state_schema = "lo double, hi double"
    result_type = "double"

    def initialize(self):
        return (None, None)

    def update(self, state, values):
        import pyarrow.compute as pc

        if pc.count(values).as_py() == 0:
            return state
        lo, hi = pc.min(values).as_py(), pc.max(values).as_py()
        return self.merge(state, (lo, hi))

    def merge(self, a, b):
        los = [x for x in (a[0], b[0]) if x is not None]
        his = [x for x in (a[1], b[1]) if x is not None]
        return (min(los) if los else None, max(his) if his else None)

    def evaluate(self, state):
        return None if state[0] is None else state[1] - state[0]


def _avg_ref(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return NAN if any(math.isnan(v) for v in vals) else sum(vals) / len(vals)


def test_custom_average_is_independent_of_partitioning(spark, feed):
    expected = {}
    for name, score, subject in SCORES:
        expected.setdefault(subject, []).append(score)
    for parts in (1, 3, 7):
        got = {r.subject: r.avg_score for r in scores.custom_average(feed.repartition(parts)).collect()}
        assert set(got) == set(expected)
        for k, vals in expected.items():
            want = _avg_ref(vals)
            if want is None:
                assert got[k] is None
            elif math.isnan(want):
                assert math.isnan(got[k])
            else:
                assert got[k] == pytest.approx(want)


def test_custom_aggregator_with_skewed_key(spark):
    df = spark.range(20000).selectExpr("CASE WHEN id % 3 = 0 THEN 'other' ELSE 'hot' END AS k", "CAST(id AS DOUBLE) AS v")
    got = {r.k: r.spread for r in aggregate(df.repartition(9), ["k"], "v", Spread(), "spread").collect()}
    assert got == {"hot": 19999.0 - 1.0, "other": 19998.0}
    total = aggregate(df, [], "v", Average(), "avg").first()
    assert total["avg"] == pytest.approx(9999.5)


def test_sql_registered_functions(spark, feed):
    register_builtin_functions(spark)
    feed.createOrReplaceTempView("feed")
    rows = {
        r.name: r
        for r in spark.sql(
            "SELECT name, StringCount(name) AS c, sparkudaf(score) AS a, toup(name) AS u, sparkudf(name) AS s FROM feed GROUP BY name"
        ).collect()
    }
    assert rows[None].c == 2 and rows[None].a == 20.0 and rows[None].u == "" and rows[None].s is None
    assert rows["none"].a is None and math.isnan(rows["nan"].a)
    assert rows[""].s == "_ok"
    register_aggregator(spark, "spread", Spread())
    assert spark.sql("SELECT spread(score) AS x FROM feed WHERE subject = 'art'").first().x == 10.0


def test_user_table_functions(spark):
    from pyspark.sql.functions import udtf

    @udtf(returnType="word string")
    class Words:
        def eval(self, text: str):
            for w in (text or "").split():
                yield (w,)

    register_table_function(spark, "words_of", Words)
    register_table_function(spark, "halves", sql="(s STRING) RETURNS TABLE (h STRING) RETURN SELECT explode(split(s, '/'))")
    spark.createDataFrame([(1, "a b"), (2, "c/d")], "id int, s string").createOrReplaceTempView("tf_input")
    got = spark.sql("SELECT t.id, w.word FROM tf_input t, LATERAL words_of(t.s) w").collect()
    assert sorted((r.id, r.word) for r in got) == [(1, "a"), (1, "b"), (2, "c/d")]
    got = spark.sql("SELECT t.id, h.h FROM tf_input t, LATERAL halves(t.s) h").collect()
    assert sorted((r.id, r.h) for r in got) == [(1, "a b"), (2, "c"), (2, "d")]


def test_latest_member_rows_against_window(spark):
    from pyspark.sql import Window

    rows = [
        (1, "a", "2026-01-02 00:00:00", "20260102"),
        (1, "b", "2026-01-03 00:00:00", "20260101"),
        (1, "c", None, "20260105"),
        (2, "d", None, "20260101"),
        (2, "e", None, "20260102"),
        (3, "f", "2026-01-01 00:00:00", "20260101"),
        (3, "f", "2026-01-01 00:00:00", "20260101"),
    ]
    df = spark.createDataFrame(rows, "member_id bigint, member_name string, updated_at string, pt string").withColumn(
        "updated_at", F.col("updated_at").cast("timestamp_ntz")
    )
    got = sorted(tuple(r) for r in members.latest_member_rows(df).collect())
    w = Window.partitionBy("member_id").orderBy(F.col("updated_at").desc_nulls_last(), F.col("pt").desc())
    want = sorted(tuple(r) for r in df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn").collect())
    assert got == want


def test_value_and_distinct_counts(spark):
    df = spark.createDataFrame(
        [("m", NAN, ["a"], ("x", None)), ("M", NAN, ["a"], ("x", None)), (None, 1.0, [], None), (" m", 1.0, None, ("x", None))],
        "g string, d double, tags array<string>, st struct<a:string,b:string>",
    )
    counts = {(r.column_name, r.value): r.cnt for r in members.column_value_counts(df, ["g"]).collect()}
    assert counts == {("g", "m"): 1, ("g", "M"): 1, ("g", None): 1, ("g", " m"): 1}
    distinct = {r.column_name: r.distinct_count for r in members.column_distinct_counts(df).collect()}
    assert distinct == {"g": 3, "d": 2, "tags": 2, "st": 1}
    approx = {r.column_name: r.approx_distinct for r in members.approx_column_distinct(df).collect()}
    assert approx == distinct
    empty = {r.column_name: r.approx_distinct for r in members.approx_column_distinct(df.limit(0)).collect()}
    assert empty == {"g": 0, "d": 0, "tags": 0, "st": 0}


def test_kv_key_counts(spark):
    df = spark.createDataFrame([(1, "a:1;a:2;"), (2, ":"), (3, ""), (4, None), (5, "b:1:2;:v")], "member_id bigint, ext_attrs string")
    got = {r.attr_key: r.cnt for r in members.kv_key_counts(df).collect()}
    assert got == {"a": 2, None: 1, "": 2, "b": 1}


def test_vectorised_and_looped_partials_agree(spark):
    from tablescope.functions.udaf import RowCount

    class LoopedAverage(Average):
        update_functions = None
        merge_functions = None

    df = spark.range(30000).selectExpr(
        "CASE WHEN id % 7 = 0 THEN NULL ELSE CAST(id % 997 AS STRING) END AS k",
        "CASE WHEN id % 11 = 0 THEN NULL WHEN id = 5 THEN double('NaN') ELSE CAST(id AS DOUBLE) END AS v",
    ).repartition(6)
    fast = {r.k: r.a for r in aggregate(df, ["k"], "v", Average(), "a").collect()}
    slow = {r.k: r.a for r in aggregate(df, ["k"], "v", LoopedAverage(), "a").collect()}
    assert fast.keys() == slow.keys()
    for k in fast:
        if slow[k] != slow[k]:
            assert fast[k] != fast[k]
        else:
            assert fast[k] == pytest.approx(slow[k])
    counts = {r.k: r.n for r in aggregate(df, ["k"], "v", RowCount(), "n").collect()}
    want = {r.k: r.n for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == want


def test_user_aggregate_property_partitioning_and_order(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32), st.integers(-5, 5).map(float))
    rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None, "A"]), values), min_size=0, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(rows_strategy, st.integers(1, 5))
    def check(rows, parts):
        df = spark.createDataFrame(rows, "k string, v double")
        got = {r.k: r.a for r in aggregate(df.repartition(parts), ["k"], "v", Average(), "a").collect()}
        groups = {}
        for k, v in rows:
            groups.setdefault(k, []).append(v)
        assert set(got) == set(groups)
        for k, vals in groups.items():
            want = _avg_ref(vals)
            if want is None:
                assert got[k] is None
            elif math.isnan(want):
                assert math.isnan(got[k])
            else:
                assert got[k] == pytest.approx(want, rel=1e-9, abs=1e-9)

    check()


def test_full_state_buffers_are_merged(spark, monkeypatch):
    """Tasks that send their states on early give the same averages; NaN keys are one group."""
    monkeypatch.setattr(udaf, "HELD_STATES", 3)
    rows = [(float(i % 7) if i % 7 else float("nan"), float(i)) for i in range(200)]
    df = spark.createDataFrame([*rows, (None, 5.0)], "k double, v double").repartition(3)
    want = {str(r.k): r.a for r in df.groupBy("k").agg(F.avg("v").alias("a")).collect()}
    got = [(str(r.k), r.a) for r in udaf.aggregate(df, ["k"], "v", udaf.Average(), "a").collect()]
    assert len(got) == len(want) == 8
    assert dict(got) == pytest.approx(want)
