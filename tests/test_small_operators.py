import pytest
from pyspark.sql import functions as F
from tablescope.operators.relational import (
    cluster_sort,
    count_by,
    drop_prefixed,
    exclude_like,
    keep_first,
    number_rows,
    union_all,
)
from tablescope.plans.people import parse_people


def test_exclude_like_uses_sql_wildcards(spark):
    df = spark.createDataFrame([(n,) for n in ["temp_x", "template", "temp", "TEMP_x", "tmp_x", "select_sql_temp_table_1", None]], "n string")
    assert sorted(r.n for r in exclude_like(df, "n").collect()) == ["TEMP_x", "temp", "tmp_x"]


def test_drop_prefixed(spark):
    df = spark.createDataFrame([("# Partition Information",), ("id",), (None,)], "c string")
    assert [r.c for r in drop_prefixed(df, "c").collect()] == ["id", None]


def test_parse_people_modes(spark):
    good = spark.createDataFrame([("ann 31 x",), ("bo -2",)], "value string")
    assert [tuple(r) for r in parse_people(good).collect()] == [("ann", 31), ("bo", -2)]
    bad = spark.createDataFrame([("ann 31",), ("ann",)], "value string")
    with pytest.raises(Exception, match="malformed line"):
        parse_people(bad).collect()
    assert [tuple(r) for r in parse_people(bad, on_error="null").collect()] == [("ann", 31), (None, None)]
    assert [tuple(r) for r in parse_people(bad, on_error="drop").collect()] == [("ann", 31)]


def test_keep_first_and_number_rows(spark):
    df = spark.createDataFrame(
        [("d", "t", "c", "b", "x"), ("d", "t", "c", "a", "y"), ("d", "t", "c", "a", "z")],
        "db string, tbl string, col string, tcomment string, ccomment string",
    )
    top = keep_first(df, ["db", "tbl", "col"], [F.col("tcomment").asc(), F.col("ccomment").desc()]).collect()
    assert [(r.tcomment, r.ccomment) for r in top] == [("a", "z")]
    numbered = number_rows(df, ["tbl"], [F.col("ccomment")]).orderBy("ccomment").collect()
    assert [r.row_number for r in numbered] == [1, 2, 3]


def test_cluster_sort_union_count_by(spark):
    a = spark.createDataFrame([("t2", 1), ("t1", 2)], "table_name string, field_sort int")
    b = spark.createDataFrame([("t1", 1), ("t1", 1)], "table_name string, field_sort int")
    both = union_all([a, b])
    assert both.count() == 4
    clustered = cluster_sort(both, ["table_name"], ["table_name", "field_sort"])
    for part in clustered.rdd.glom().collect():
        keys = [(r.table_name, r.field_sort) for r in part]
        assert keys == sorted(keys)
    assert {r.table_name: r["count"] for r in count_by(both, "table_name").collect()} == {"t1": 3, "t2": 1}
