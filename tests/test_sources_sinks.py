import pytest

from tablescope.plans.metastore import METASTORE_TABLES, snapshot_metastore
from tablescope.sources import files, sinks
from tablescope.sources.tables import CatalogTables, FolderTables, MissingTableError

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_readers_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", None)], "name string, age int")
    sinks.write_parquet(df, f"{scratch}/p")
    sinks.write_orc(df, f"{scratch}/o")
    df.write.json(f"{scratch}/j")
    assert sorted(files.read_parquet(spark, f"{scratch}/p").collect()) == sorted(df.collect())
    assert sorted(files.read_orc(spark, f"{scratch}/o").collect()) == sorted(df.collect())
    assert sorted(files.read_json(spark, f"{scratch}/j", "name string, age int").collect()) == sorted(df.collect())
    inferred = files.read_json(spark, f"{scratch}/j")
    assert dict(inferred.dtypes)["age"] == "bigint"


def test_append_and_overwrite(spark, scratch):
    df = spark.createDataFrame([("a",)], "w string")
    for _ in range(2):
        sinks.write_orc(df, f"{scratch}/o", "append")
        sinks.write_parquet(df, f"{scratch}/p", "overwrite")
    assert spark.read.orc(f"{scratch}/o").count() == 2
    assert spark.read.parquet(f"{scratch}/p").count() == 1


def test_read_if_exists(spark, scratch):
    assert files.read_if_exists(spark, f"{scratch}/missing", "parquet") is None
    spark.range(3).write.parquet(f"{scratch}/here")
    assert files.read_if_exists(spark, f"{scratch}/here", "parquet").count() == 3


def test_text_sink_template(spark, scratch):
    df = spark.createDataFrame([("a", 2)], "word string, count bigint")
    sinks.write_text(df, f"{scratch}/t")
    with pytest.raises(Exception):
        sinks.write_text(df, f"{scratch}/t")
    assert [r.value for r in spark.read.text(f"{scratch}/t").collect()] == ["(a,2)"]
    sinks.write_text(df, f"{scratch}/t", "%s %s", mode="overwrite")
    assert [r.value for r in spark.read.text(f"{scratch}/t").collect()] == ["a 2"]


def test_first_column_casts_and_prunes(spark, scratch):
    spark.createDataFrame([(7, "x")], "id bigint, s string").write.parquet(f"{scratch}/f")
    df = files.first_column(spark.read.parquet(f"{scratch}/f"))
    assert df.collect()[0].value == "7"
    assert "ReadSchema: struct<id:bigint>" in df._jdf.queryExecution().executedPlan().toString()


def test_table_sources(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/t1.parquet")
    assert FolderTables(spark, scratch).load("t1").count() == 2
    spark.range(3).write.parquet(f"{scratch}/hive_style")
    assert FolderTables(spark, scratch).load("hive_style").count() == 3
    with pytest.raises(MissingTableError):
        FolderTables(spark, scratch).load("nope")
    spark.sql("CREATE DATABASE IF NOT EXISTS srcdb")
    spark.range(4).write.mode("overwrite").saveAsTable("srcdb.t2")
    assert CatalogTables(spark, "srcdb").load("t2").count() == 4
    with pytest.raises(MissingTableError):
        CatalogTables(spark, "srcdb").load("nope")


def test_snapshot_metastore_copies_whole_tables(spark, scratch, small_dir):
    url = "jdbc:derby:memory:snap;create=true"
    for name in METASTORE_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.jdbc(url, name, mode="overwrite", properties={"driver": DERBY})
    counts = snapshot_metastore(spark, url, f"{scratch}/snap", {"driver": DERBY}, num_partitions=4)
    for name in METASTORE_TABLES:
        src = spark.read.parquet(f"{small_dir}/{name}.parquet")
        copy = spark.read.parquet(f"{scratch}/snap/{name}")
        assert counts[name] == src.count()
        assert sorted(map(tuple, copy.select(*src.columns).collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
    # A rerun replaces the snapshot rather than adding to it.
    snapshot_metastore(spark, url, f"{scratch}/snap", {"driver": DERBY}, tables=["dbs"])
    assert spark.read.parquet(f"{scratch}/snap/dbs").count() == spark.read.parquet(f"{small_dir}/dbs.parquet").count()
