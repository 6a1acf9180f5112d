"""Entry points: one function per job, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding each input table as ``<name>.parquet``.
Outputs the jobs write (report tables, text and columnar folders, streaming
checkpoints) go under the session's shared folder (``tablescope.session``).
Each function returns the job's result as a DataFrame, read back from what it
wrote where it writes something.

Submit a job from the command line::

    spark-submit --py-files tablescope.zip tablescope/jobs.py fill_rate_report /data/warehouse --database ods_member
    python -m tablescope.jobs table_report /data/warehouse --database ods_member --table member_profile
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.registry import register_builtin_functions, register_table_function, register_upper
from tablescope.functions.udaf import Average, register_aggregator
from tablescope.plans import columns, members, metastore, people, people_loads, reports, scores, warehouse, words
from tablescope.plans.gate import wait_for_tables, wait_until_ready
from tablescope.session import fresh_dir, job_dir, work_dir
from tablescope.sources.catalog import save_table
from tablescope.sources.tables import CatalogTables, FolderTables
from tablescope.streaming import jobs as streams
from tablescope.streaming.core import table_stream

DEFAULT_DATABASE = "ods_member"
DICTIONARY_DATABASE = "dw_core"
#: Tables that the jobs of the default database read, with the rows that each needs at least.
SOURCE_TABLES = dict.fromkeys(("member_profile", "score_rows", "word_lines", "person_lines", "person_json", "member_tags_wide"), 3)
#: Size of the files that a stream of scores takes at a time, oldest first.
STREAM_BATCH_BYTES = 1 << 30


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FolderTables(spark, data_dir).load(name)


def _meta(spark: SparkSession, data_dir: str) -> metastore.Metastore:
    return metastore.Metastore.from_source(FolderTables(spark, data_dir))


def _table_location(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "tables", name)


# --- metastore -------------------------------------------------------------


def data_dictionary(spark: SparkSession, data_dir: str, database: str | None = DICTIONARY_DATABASE) -> DataFrame:
    """Data dictionary of ``database`` (all databases when None), saved as a table."""
    name = "data_dictionary" if database is not None else "data_dictionary_all"
    rows = metastore.data_dictionary(_meta(spark, data_dir), database)
    save_table(rows, name, mode="overwrite", location=_table_location(spark, name))
    # Files of a table are not read back in write order; restate the order.
    return spark.table(name).orderBy("database_name", "table_name", "integer_idx")


def data_dictionary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data dictionary of every database at once, saved as a table."""
    return data_dictionary(spark, data_dir, database=None)


def describe_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse table's data columns in order, then its partition keys, with types."""
    return metastore.describe_all_tables(_meta(spark, data_dir))


def table_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per table: database, type, comment, column and partition-key counts, throwaway flag."""
    return metastore.table_catalog_summary(_meta(spark, data_dir))


def database_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: kept and throwaway tables, kept tables' columns and how many lack a comment."""
    return metastore.database_summary(_meta(spark, data_dir))


def column_comment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of kept tables in every database whose comment is missing or blank."""
    return metastore.column_comment_gaps(_meta(spark, data_dir))


def comment_coverage_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table owner: kept tables and columns with and without a usable comment."""
    return metastore.comment_coverage_by_owner(_meta(spark, data_dir))


def metastore_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metastore references that lead nowhere, as (kind, id) findings."""
    return metastore.metastore_orphans(_meta(spark, data_dir))


# --- fill-rate reports ---------------------------------------------------------


def fill_rate_report(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Flagship: the database fill-rate report, written as ``result_hive_meta_info``."""
    source = FolderTables(spark, data_dir)
    rows = reports.fill_rate_rows(metastore.Metastore.from_source(source), source, database)
    return reports.write_report(rows, reports.FILL_RATE_TABLE, location=_table_location(spark, reports.FILL_RATE_TABLE))


def catalog_fill_rate_report(spark: SparkSession, metastore_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The fill-rate report over tables of the session catalog.

    The metastore extract is read from ``metastore_dir``; each kept table's
    data is the catalog table ``database.<name>``. The report is written as
    ``database.result_hive_meta_info``.
    """
    meta = _meta(spark, metastore_dir)
    rows = reports.fill_rate_rows(meta, CatalogTables(spark, database), database)
    name = f"{database}.{reports.FILL_RATE_TABLE}"
    return reports.write_report(rows, name, location=_table_location(spark, f"{database}.{reports.FILL_RATE_TABLE}"))


def null_report(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The database null report, written as ``result_table_information``."""
    source = FolderTables(spark, data_dir)
    rows = reports.null_report_rows(metastore.Metastore.from_source(source), source, database)
    return reports.write_report(rows, reports.NULL_REPORT_TABLE, location=_table_location(spark, reports.NULL_REPORT_TABLE))


def null_report_alpha(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The null report with columns numbered alphabetically within each table."""
    source = FolderTables(spark, data_dir)
    return reports.null_report_rows(metastore.Metastore.from_source(source), source, database, field_order="name")


def table_report(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = "member_profile"
) -> DataFrame:
    """Fill-rate report of one table, stored as the ORC table ``result_hive_meta_info``."""
    source = FolderTables(spark, data_dir)
    rows = reports.table_report_rows(metastore.Metastore.from_source(source), source, database, table)
    name = reports.FILL_RATE_TABLE
    return reports.write_report(rows, name, fmt="orc", location=_table_location(spark, name + "_orc"))


def table_row_counts(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Row count of every kept table of ``database``; a kept table without data fails."""
    source = FolderTables(spark, data_dir)
    return reports.table_row_counts(metastore.Metastore.from_source(source), source, database)


def partition_fill_rate(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Fill rate per partition of every partitioned kept table of ``database``."""
    source = FolderTables(spark, data_dir)
    return reports.partition_fill_rate(metastore.Metastore.from_source(source), source, database)


def row_count_drift(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Recorded ``numRows`` statistics of kept tables against their actual row counts."""
    source = FolderTables(spark, data_dir)
    return reports.row_count_drift(metastore.Metastore.from_source(source), source, database)


def sparse_columns(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Report columns of ``database`` with rows but fewer than half of them filled."""
    source = FolderTables(spark, data_dir)
    return reports.sparse_columns(metastore.Metastore.from_source(source), source, database)


def schema_drift_check(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Columns registered in the metastore but not in the data, or the reverse."""
    source = FolderTables(spark, data_dir)
    return reports.schema_drift_check(metastore.Metastore.from_source(source), source, database)


def fill_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate of every ``member_profile`` column for each load day ``pt``."""
    return reports.fill_rate_by_day(_table(spark, data_dir, "member_profile"))


def fill_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each database's latest archived fill rates against those of the run before."""
    return warehouse.fill_rate_change(_table(spark, data_dir, "report_runs"))


def _kept_tables(spark: SparkSession, data_dir: str, database: str) -> dict[str, DataFrame]:
    source = FolderTables(spark, data_dir)
    return {name: source.load(name) for name in reports.kept_table_names(metastore.Metastore.from_source(source), database)}


def join_candidates(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Columns of ``database`` whose values all occur in a column of another table."""
    return columns.join_candidates(spark, _kept_tables(spark, data_dir, database))


def numeric_column_summary(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Extremes, mean and exact quartiles of every numeric column of ``database``."""
    return columns.numeric_column_summary(spark, _kept_tables(spark, data_dir, database))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ``member_profile`` columns are missing together, and in how many rows."""
    return columns.missing_patterns(_table(spark, data_dir, "member_profile"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of ``member_profile``: counts and rounded fill rate per column except ``pt``."""
    return reports.column_profile(_table(spark, data_dir, "member_profile"))


# --- member snapshot -------------------------------------------------------------


def latest_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest ``member_profile`` row of each member."""
    return members.latest_member_rows(_table(spark, data_dir, "member_profile"))


def explode_attr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``k:v`` pair of ``member_profile.ext_attrs``."""
    return members.explode_attr_pairs(_table(spark, data_dir, "member_profile"))


def kv_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each attribute key occurs in ``member_profile.ext_attrs``."""
    return members.kv_key_counts(_table(spark, data_dir, "member_profile"))


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of the text columns of ``member_profile``."""
    return members.column_value_counts(_table(spark, data_dir, "member_profile"))


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of every ``member_profile`` column."""
    return members.column_distinct_counts(_table(spark, data_dir, "member_profile"))


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts of every ``member_profile`` column."""
    return members.approx_column_distinct(_table(spark, data_dir, "member_profile"))


def sql_named_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``toup`` and ``sparkudf`` called by name from SQL over ``member_profile``."""
    return members.sql_named_functions(spark, _table(spark, data_dir, "member_profile"))


def value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of whole first-column values of ``member_profile``; empty if it is missing."""
    counts = words.value_count_path(spark, f"{data_dir.rstrip('/')}/member_profile.parquet", "parquet")
    if counts is None:
        return spark.createDataFrame([], "value string, count bigint")
    return counts


def user_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table function and call it by name from SQL over ``member_profile``.

    The function here is a SQL table function giving the ``;``-separated
    pieces of ``ext_attrs`` with their positions; a Python UDTF class
    registers the same way (``register_table_function(spark, name, cls)``).
    """
    register_table_function(
        spark,
        "attr_pieces",
        sql="(s STRING) RETURNS TABLE (pos INT, piece STRING) "
        "RETURN SELECT pos, col AS piece FROM (SELECT posexplode(split(s, ';')))",
    )
    _table(spark, data_dir, "member_profile").createOrReplaceTempView("member_profile")
    return spark.sql(
        "SELECT m.member_id, t.pos, t.piece FROM member_profile m, LATERAL attr_pieces(m.ext_attrs) t"
    )


# --- score feed ----------------------------------------------------------------


# What user_table_function returns: every ';'-separated piece of ext_attrs with its position.
USER_TABLE_FUNCTION_SQL = r"""
SELECT member_id, (i - 1)::INT AS pos, parts[i] AS piece
FROM (SELECT member_id, parts, unnest(generate_series(1, len(parts))) AS i
      FROM (SELECT member_id, string_split(ext_attrs, ';') AS parts FROM member_profile WHERE ext_attrs IS NOT NULL))
"""


def names_with_suffix(spark: SparkSession, data_dir: str, suffix: str = "_ok") -> DataFrame:
    """``score_rows`` names with a suffix appended (also SQL ``sparkudf``)."""
    register_builtin_functions(spark, suffix)
    return scores.names_with_suffix(_table(spark, data_dir, "score_rows"), suffix)


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact name of ``score_rows`` (also SQL ``StringCount``)."""
    register_builtin_functions(spark)
    return scores.name_counts(_table(spark, data_dir, "score_rows"))


def name_counts_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per upper-cased name of ``score_rows``."""
    return scores.name_counts_ignore_case(_table(spark, data_dir, "score_rows"))


def score_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per exact name of ``score_rows`` (also SQL ``sparkudaf``)."""
    register_builtin_functions(spark)
    return scores.score_average(_table(spark, data_dir, "score_rows"))


def custom_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average per subject by the two-phase user aggregate (also SQL ``custom_average``)."""
    register_aggregator(spark, "custom_average", Average())
    return scores.custom_average(_table(spark, data_dir, "score_rows"))


def name_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: rows, scored rows, mean, lowest and highest score, in one pass."""
    return scores.name_score_summary(_table(spark, data_dir, "score_rows"))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``score_rows`` with exact repeated rows removed."""
    return scores.dedupe_rows(_table(spark, data_dir, "score_rows"))


def readiness_gate(
    spark: SparkSession, data_dir: str, min_rows: int = 3, interval: float = 3.0, timeout: float = 600.0
) -> DataFrame:
    """Wait until ``score_rows`` holds ``min_rows`` rows, re-counting every ``interval`` s."""
    return wait_until_ready(lambda: _table(spark, data_dir, "score_rows"), min_rows, interval, timeout)


def source_tables_gate(spark: SparkSession, data_dir: str, interval: float = 3.0, timeout: float = 600.0) -> DataFrame:
    """Wait until all ``SOURCE_TABLES`` have their least row counts in the same round."""
    return wait_for_tables(spark, FolderTables(spark, data_dir), SOURCE_TABLES, interval, timeout)


# --- text and people -----------------------------------------------------------


def word_count_columnar(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Word count over column 0 of ``word_lines``, written back in ``fmt``."""
    source = f"{data_dir.rstrip('/')}/word_lines.parquet"
    return words.word_count_columnar(spark, source, job_dir(spark, "word_count_columnar", data_dir), fmt)


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in total order, written in that order.

    The ordered counts are written once; the returned rows are read back from
    that output and put in order again (the counts, not the source text, are
    sorted a second time), since files are not read back in write order.
    """
    ordered = words.word_count_sorted(_table(spark, data_dir, "word_lines"))
    target = job_dir(spark, "word_count_sorted", data_dir)
    ordered.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).orderBy(F.col("count").desc(), F.col("word").asc())


def split_to_rows(spark: SparkSession, data_dir: str, pattern: str = r"\s*,\s*") -> DataFrame:
    """``word_lines`` values split on ``pattern`` into one row per piece."""
    return words.split_to_rows(_table(spark, data_dir, "word_lines"), pattern)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct words in ``word_lines``."""
    return words.approx_distinct_words(_table(spark, data_dir, "word_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 1% of all tokens of ``word_lines``."""
    return words.approx_frequent_words(_table(spark, data_dir, "word_lines"))


def validate_people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate person lines; invalid lines go to a quarantine folder."""
    checked = people.validate_people_lines(_table(spark, data_dir, "person_lines"))
    quarantine = job_dir(spark, "validate_people_lines", data_dir)
    checked.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return checked


def ingest_people_text(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load person lines, whole files or nothing, into a fresh folder; return what was loaded."""
    target = fresh_dir(spark, "ingest_people_text")
    people.ingest_people(_table(spark, data_dir, "person_lines"), f"{target}/rows", fmt, quarantine=f"{target}/rejected")
    return spark.read.format(fmt).load(f"{target}/rows")


def load_people_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load person files into a new ORC folder; return what each day added."""
    base = fresh_dir(spark, "load_people_daily")
    log = people_loads.load_new_files(_table(spark, data_dir, "person_lines"), f"{base}/rows", f"{base}/ledger")
    return log.drop("load_no")


def people_name_frequency(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load person files into a columnar folder, then count names from its first column."""
    target = job_dir(spark, "people_name_frequency", data_dir)
    people.ingest_people(_table(spark, data_dir, "person_lines"), target, fmt, mode="overwrite")
    counts = words.value_count_path(spark, target, fmt)
    return counts if counts is not None else spark.createDataFrame([], "value string, count bigint")


def read_people_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON person lines; quarantine the rest; write parsed rows as Parquet."""
    rows, quarantine = people.read_people_json(_table(spark, data_dir, "person_json"))
    target = job_dir(spark, "read_people_json", data_dir)
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    rows.write.mode("overwrite").parquet(f"{target}/rows")
    return spark.read.parquet(f"{target}/rows")


def json_names_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased name of each JSON person line (also SQL ``toup``)."""
    register_upper(spark)
    return people.json_names_upper(_table(spark, data_dir, "person_json"))


def profile_json_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate of name, age and ts over the parsed JSON person lines."""
    return people.profile_json_people(_table(spark, data_dir, "person_json"))


# --- streaming -----------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    # Stable per source: a rerun resumes from the checkpoint instead of recounting.
    base = job_dir(spark, name, data_dir)
    return f"{base}/result", f"{base}/checkpoint"


def streaming_word_count(spark: SparkSession, data_dir: str, every: str | None = None) -> DataFrame:
    """Word counts of ``word_lines`` read as a stream of files; resumes on rerun."""
    result, checkpoint = _stream_dirs(spark, "streaming_word_count", data_dir)
    stream = table_stream(spark, data_dir, "word_lines")
    return streams.stream_word_count(stream, result, checkpoint, every=every)


def streaming_name_counts(spark: SparkSession, data_dir: str, every: str | None = None) -> DataFrame:
    """Running row count per name over ``score_rows`` read as a stream."""
    result, checkpoint = _stream_dirs(spark, "streaming_name_counts", data_dir)
    stream = table_stream(spark, data_dir, "score_rows", max_bytes_per_trigger=STREAM_BATCH_BYTES)
    return streams.stream_key_counts(stream, result, checkpoint, "name", every=every)


def streaming_score_average(spark: SparkSession, data_dir: str, every: str | None = None) -> DataFrame:
    """Running mean score per name over ``score_rows`` read as a stream."""
    result, checkpoint = _stream_dirs(spark, "streaming_score_average", data_dir)
    stream = table_stream(spark, data_dir, "score_rows", max_bytes_per_trigger=STREAM_BATCH_BYTES)
    return streams.stream_key_average(stream, result, checkpoint, "name", "score", every=every)


def streaming_score_arrivals(spark: SparkSession, data_dir: str, every: str | None = None) -> DataFrame:
    """How many days late the scores of each day arrive, over ``score_rows`` read as a stream."""
    result, checkpoint = _stream_dirs(spark, "streaming_score_arrivals", data_dir)
    stream = table_stream(spark, data_dir, "score_rows", max_bytes_per_trigger=STREAM_BATCH_BYTES)
    return streams.stream_arrival_delays(stream, result, checkpoint, every=every)


def streaming_fill_rate(spark: SparkSession, data_dir: str, every: str | None = None) -> DataFrame:
    """Running fill rate of every ``member_profile`` column read as a stream."""
    result, checkpoint = _stream_dirs(spark, "streaming_fill_rate", data_dir)
    stream = table_stream(spark, data_dir, "member_profile")
    return streams.stream_fill_rate(stream, result, checkpoint, every=every)


def streaming_ingest_people(spark: SparkSession, data_dir: str, every: str | None = None) -> DataFrame:
    """``person_lines`` loaded as they arrive, whole files or nothing."""
    base = job_dir(spark, "streaming_ingest_people", data_dir)
    stream = table_stream(spark, data_dir, "person_lines")
    return streams.stream_ingest_people(
        stream, f"{base}/rows", f"{base}/checkpoint", rejected=f"{base}/rejected", every=every
    )


JOBS = {
    name: fn
    for name, fn in list(globals().items())
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == __name__ and name != "main"
}


def main(argv: list[str] | None = None) -> int:
    """Command line: run one job and show its result."""
    parser = argparse.ArgumentParser(prog="tablescope.jobs", description="Run one tablescope job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--database", help="database to report on (report jobs)")
    parser.add_argument("--table", help="table to report on (table_report)")
    parser.add_argument("--every", help="streaming jobs: keep running, checking for new files at this interval")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablescope-{args.job}").getOrCreate()
    kwargs = {}
    if args.database:
        kwargs["database"] = args.database
    if args.table:
        kwargs["table"] = args.table
    if args.every:
        kwargs["every"] = args.every
    result = JOBS[args.job](spark, args.data_dir, **kwargs)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
