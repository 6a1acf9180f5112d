import pytest
from pyspark.sql import functions as F
from tablescope.plans import metastore, reports
from tablescope.sources.tables import FolderTables, MissingTableError


def small_metastore(spark):
    """A made-up metastore: database 'shop' with tables t, template, temp, temp_x, tmp_x and empty_t."""
    dbs = spark.createDataFrame(
        [(1, "shop", "loc1", "o", "USER"), (2, "other", "loc2", None, "ROLE")],
        "db_id bigint, name string, db_location_uri string, owner_name string, owner_type string",
    )
    tbls = spark.createDataFrame(
        [
            (10, 1, 100, "t", "MANAGED_TABLE", "o", 0, 0),
            (11, 1, 101, "template", "MANAGED_TABLE", "o", 0, 0),
            (12, 1, 102, "temp", "MANAGED_TABLE", "o", 0, 0),
            (13, 1, 103, "temp_x", "MANAGED_TABLE", "o", 0, 0),
            (14, 1, 104, "tmp_x", "MANAGED_TABLE", "o", 0, 0),
            (15, 2, None, "no_sd", "VIRTUAL_VIEW", None, 0, 0),
            (16, 2, 106, "elsewhere", "MANAGED_TABLE", "o", 0, 0),
            (17, 9, 107, "lost_db", "MANAGED_TABLE", "o", 0, 0),
        ],
        "tbl_id bigint, db_id bigint, sd_id bigint, tbl_name string, tbl_type string, owner string, "
        "create_time int, last_access_time int",
    )
    params = spark.createDataFrame(
        [(10, "comment", "table t"), (10, "numRows", "3"), (12, "comment", ""), (14, "totalSize", "1"), (99, "comment", "x")],
        "tbl_id bigint, param_key string, param_value string",
    )
    sds = spark.createDataFrame(
        [(100, 1000, "l", "f", 0), (101, 1001, "l", "f", 0), (102, 1002, "l", "f", 0), (103, 1003, "l", "f", 0),
         (104, 1004, "l", "f", 0), (106, 1006, "l", "f", 0), (107, None, None, "f", 0), (200, 1000, "p", "f", 0)],
        "sd_id bigint, cd_id bigint, location string, input_format string, num_buckets int",
    )
    cols = spark.createDataFrame(
        [
            (1000, "id col", "id", "int", 0),
            (1000, None, "Name", "string", 1),
            (1000, "　", "note", "string", 2),
            (1000, "gone", "missing", "string", 3),
            (1002, "k", "k", "int", 0),
            (1004, "", "a", "int", 0),
            (1006, "e", "e", "int", 0),
        ],
        "cd_id bigint, comment string, column_name string, type_name string, integer_idx int",
    )
    pkeys = spark.createDataFrame(
        [(10, "pt", "string", "day", 0), (88, "pt", "string", None, 0)],
        "tbl_id bigint, pkey_name string, pkey_type string, pkey_comment string, integer_idx int",
    )
    return metastore.Metastore(dbs, tbls, params, sds, cols, pkeys)


def write_tables(spark, folder):
    spark.createDataFrame(
        [(1, "a", None, "p"), (2, "", None, "p"), (3, None, None, "q")],
        "id int, name string, note string, pt string",
    ).write.parquet(f"{folder}/t.parquet")
    spark.createDataFrame([(1,), (None,)], "k int").write.parquet(f"{folder}/temp.parquet")
    spark.createDataFrame([], "a int").write.parquet(f"{folder}/tmp_x.parquet")


def test_dictionary_keeps_only_kept_tables(spark):
    meta = small_metastore(spark)
    rows = metastore.data_dictionary(meta, "shop").collect()
    assert {r.table_name for r in rows} == {"t", "temp", "tmp_x"}
    t_rows = [r for r in rows if r.table_name == "t"]
    assert [r.column_name for r in t_rows] == ["id", "Name", "note", "missing"]
    assert {r.table_comment for r in t_rows} == {"table t"}
    assert [r.table_comment for r in rows if r.table_name == "tmp_x"] == [None]
    assert [r.table_comment for r in rows if r.table_name == "temp"] == [""]


def test_fill_rate_report_rows(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    source = FolderTables(spark, scratch)
    rows = {(r.table_name, r.column_name): r for r in reports.fill_rate_rows(meta, source, "shop").collect()}
    # 'Name' matches data column 'name' ignoring case; 'missing' and partition 'pt' are left out.
    assert set(rows) == {("t", "id"), ("t", "Name"), ("t", "note"), ("temp", "k"), ("tmp_x", "a")}
    assert (rows[("t", "Name")].unempty_num, rows[("t", "Name")].saturation) == (2, "66.66666666666666%")
    assert rows[("t", "Name")].field_sort == 1
    assert rows[("t", "note")].saturation == "0.0%"
    assert rows[("temp", "k")].saturation == "50.0%"
    assert (rows[("tmp_x", "a")].total_num, rows[("tmp_x", "a")].saturation) == (0, "100.00%")
    assert rows[("t", "note")].column_comment == "　"


def test_null_report_and_alpha(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    source = FolderTables(spark, scratch)
    rows = {(r.table_name, r.column_name): r for r in reports.null_report_rows(meta, source, "shop").collect()}
    assert (rows[("t", "Name")].empty_num, rows[("t", "Name")].saturation) == (1, "66.67%")
    assert rows[("t", "id")].saturation == "100.0%"
    alpha = {(r.table_name, r.column_name): r.field_sort for r in reports.null_report_rows(meta, source, "shop", "name").collect()}
    assert alpha[("t", "Name")] == 1 and alpha[("t", "id")] == 2 and alpha[("t", "note")] == 3


def test_missing_data_fails(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    spark.createDataFrame([], "e int").write.parquet(f"{scratch}/other_dir_marker.parquet")
    with pytest.raises(MissingTableError):
        reports.fill_rate_rows(meta, FolderTables(spark, scratch), "other").collect()


def test_report_write_replaces_table(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    source = FolderTables(spark, scratch)
    for _ in range(2):
        out = reports.write_report(reports.fill_rate_rows(meta, source, "shop"), "report_test", location=f"{scratch}/rt")
        assert out.count() == 5


def test_table_report_upper_cases(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    rows = reports.table_report_rows(meta, FolderTables(spark, scratch), "shop", "t").collect()
    assert sorted(r.column_name for r in rows) == ["ID", "NAME", "NOTE"]
    assert {r.table_name for r in rows} == {"T"}


def test_schema_drift_and_sparse(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    source = FolderTables(spark, scratch)
    drift = sorted((r.table_name, r.column_name, r.side) for r in reports.schema_drift_check(meta, source, "shop").collect())
    assert drift == [("t", "missing", "metastore_only")]
    sparse = sorted((r.table_name, r.column_name) for r in reports.sparse_columns(meta, source, "shop").collect())
    assert sparse == [("t", "note")]


def test_metastore_audits(spark):
    meta = small_metastore(spark)
    orphans = sorted((r.kind, r.id) for r in metastore.metastore_orphans(meta).collect())
    assert orphans == [
        ("params_without_table", 99),
        ("pkeys_without_table", 88),
        ("sd_without_columns", 101),
        ("sd_without_columns", 103),
        ("sd_without_columns", 107),
        ("table_without_db", 17),
        ("table_without_sd", 15),
    ]
    summary = {r.database_name: r for r in metastore.database_summary(meta).collect()}
    assert (summary["shop"].table_count, summary["shop"].throwaway_count) == (3, 2)
    assert (summary["shop"].column_count, summary["shop"].uncommented_count) == (6, 3)
    gaps = sorted((r.table_name, r.column_name) for r in metastore.column_comment_gaps(meta).collect())
    assert gaps == [("t", "Name"), ("t", "note"), ("tmp_x", "a")]
    described = {(r.table_name, r.column_name): (r.position, r.is_partition) for r in metastore.describe_all_tables(meta).collect()}
    assert described[("t", "pt")] == (4, True)
    catalog = {r.table_name: r for r in metastore.table_catalog_summary(meta).collect()}
    assert catalog["template"].throwaway and not catalog["tmp_x"].throwaway and not catalog["temp"].throwaway
    assert (catalog["t"].column_count, catalog["t"].partition_key_count) == (4, 1)
    assert catalog["no_sd"].column_count == 0


def test_report_of_an_unknown_table_fails(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    with pytest.raises(ValueError, match="no_such_table"):
        reports.table_report_rows(meta, FolderTables(spark, scratch), "shop", "no_such_table")


def test_row_count_drift(spark, scratch):
    meta = small_metastore(spark)
    meta.table_params = spark.createDataFrame(
        [(10, "numRows", "3"), (12, "numRows", "5"), (14, "numRows", "-1")],
        "tbl_id bigint, param_key string, param_value string",
    )
    write_tables(spark, scratch)
    rows = {r.table_name: (r.recorded_rows, r.actual_rows, r.status) for r in reports.row_count_drift(meta, FolderTables(spark, scratch), "shop").collect()}
    assert rows == {"t": (3, 3, "match"), "temp": (5, 2, "stale"), "tmp_x": (None, 0, "unknown")}


def test_partition_fill_rate(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    rows = {
        (r.table_name, r.partition, r.column_name): (r.total_num, r.unempty_num)
        for r in reports.partition_fill_rate(meta, FolderTables(spark, scratch), "shop").collect()
    }
    assert rows == {
        ("t", "pt=p", "id"): (2, 2),
        ("t", "pt=p", "name"): (2, 2),
        ("t", "pt=p", "note"): (2, 0),
        ("t", "pt=q", "id"): (1, 1),
        ("t", "pt=q", "name"): (1, 0),
        ("t", "pt=q", "note"): (1, 0),
    }


def test_database_without_tables_gives_empty_reports(spark, scratch):
    meta = small_metastore(spark)
    meta.dbs = meta.dbs.unionByName(
        spark.createDataFrame([(3, "empty_db", "loc3", None, "USER")], meta.dbs.schema)
    )
    source = FolderTables(spark, scratch)
    assert reports.fill_rate_rows(meta, source, "empty_db").count() == 0
    assert reports.null_report_rows(meta, source, "empty_db").columns[-2:] == ["empty_num", "saturation"]
    assert reports.table_row_counts(meta, source, "empty_db").count() == 0
    assert reports.partition_fill_rate(meta, source, "empty_db").count() == 0


def test_written_report_is_clustered_by_table(spark, scratch):
    meta = small_metastore(spark)
    write_tables(spark, scratch)
    source = FolderTables(spark, scratch)
    location = f"{scratch}/clustered"
    reports.write_report(reports.fill_rate_rows(meta, source, "shop"), "clustered_test", location=location)
    rows = spark.table("clustered_test").select("table_name", "field_sort", F.input_file_name().alias("f")).collect()
    assert rows and all(location in r.f for r in rows)
    files_of = {}
    for r in rows:
        files_of.setdefault(r.table_name, set()).add(r.f)
    assert all(len(fs) == 1 for fs in files_of.values())
    import pyarrow.parquet as pq

    for f in {r.f for r in rows}:
        t = pq.read_table(f.replace("file://", "").replace("file:", ""), columns=["table_name", "field_sort"]).to_pylist()
        keys = [(x["table_name"], x["field_sort"]) for x in t]
        assert keys == sorted(keys)


def test_comment_coverage_by_owner(spark):
    meta = small_metastore(spark)
    rows = {r.owner: tuple(r)[1:] for r in metastore.comment_coverage_by_owner(meta).collect()}
    # Kept tables of known databases: t (owner o, commented, 4 columns of which 2 usable),
    # temp (o, blank comment, 1 column), tmp_x (o, no comment, 1 blank column),
    # no_sd (no owner, no columns), elsewhere (o, 1 commented column).
    assert rows == {"o": (4, 1, 7, 4), None: (1, 0, 0, 0)}
