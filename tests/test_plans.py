"""Plan checks: native functions stay in the JVM, each table is scanned once, reads are pruned."""

import pytest

from tablescope import jobs
from tablescope.plans import metastore, reports
from tablescope.sources.tables import FolderTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.fill_rate_report,
        jobs.null_report,
        jobs.word_count_sorted,
        jobs.read_people_json,
        jobs.json_names_upper,
        jobs.explode_attr_pairs,
        jobs.kv_key_counts,
        jobs.name_counts,
        jobs.score_average,
        jobs.latest_member_rows,
        jobs.validate_people_lines,
        jobs.split_to_rows,
        jobs.sql_named_functions,
        jobs.approx_column_distinct,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_native_jobs(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsIn"):
        assert marker not in plan, marker


def test_report_scans_each_data_table_once(spark, small_dir):
    source = FolderTables(spark, small_dir)
    rows = reports.fill_rate_rows(metastore.Metastore.from_source(source), source, "ods_member")
    plan = plan_of(rows)
    for table in ["member_profile", "score_rows", "word_lines", "person_lines", "person_json", "member_tags_wide"]:
        assert plan.count(f"/{table}.parquet]") == 1, table


def test_value_count_reads_only_the_first_column(spark, small_dir):
    plan = plan_of(jobs.value_count(spark, small_dir))
    assert "ReadSchema: struct<member_id:bigint>" in plan
