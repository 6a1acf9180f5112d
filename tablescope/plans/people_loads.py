"""Repeated loads of person files into one growing folder, with a ledger of what was loaded.

A run takes the files that the ledger doesn't know, checks each as a whole and adds the rows
of the good ones. Data and ledger are partitioned by the number of the run: Spark puts each
partition in place with one rename, first the data, then the ledger's entry, which
completes the load. A run that stops in between has no entry, so the next one takes the
same number and replaces what is there. Nothing is loaded twice, and no day is ever
half there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.aggregates import sum_or_zero
from tablescope.plans.people import validate_people_lines
from tablescope.session import checkpoint_dir
from tablescope.sources.files import read_if_exists
from tablescope.sources.sinks import ensure_disjoint

LEDGER_SCHEMA = "file_name string, load_day string, row_num bigint, bad_lines bigint, first_bad_line bigint, load_no int"
PEOPLE_SCHEMA = "name string, age int, load_no int, load_day string"


def load_day(file_name: Column | str) -> Column:
    """The eight digits after ``/d=`` in a file's name, or null."""
    return F.nullif(F.regexp_extract(file_name, r"/d=([0-9]{8})", 1), F.lit(""))


def _put(rows: DataFrame, path: str, fmt: str, *partitions: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).format(fmt).save(path)


def read_ledger(spark, ledger: str) -> DataFrame | None:
    """One row per file that was ever taken up, or None before the first load; ``bad_lines`` is 0 for accepted files."""
    if read_if_exists(spark, ledger, "parquet") is None:
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def load_new_files(lines: DataFrame, target: str, ledger: str, fmt: str = "orc") -> DataFrame:
    """Add the rows of all new, fully valid files of ``lines`` to ``target``; return the log of all loads.

    ``lines`` has ``value``, ``file_name`` and ``line_no``. A file whose name is in the ledger is left alone,
    whether it was accepted or not. ``target`` and ``ledger`` must be separate folders used by nothing
    else; either may not exist yet. Runs must not overlap.
    """
    ensure_disjoint(target, ledger)
    spark = lines.sparkSession
    checkpoint_dir(spark)
    known = read_ledger(spark, ledger)
    number = 0
    if known is not None:
        last = known.agg(F.max("load_no")).first()[0]
        number = 0 if last is None else last + 1
        lines = lines.join(known.select("file_name"), "file_name", "left_anti")
    checked = validate_people_lines(lines)
    files = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_num"), F.count("error").alias("bad_lines"), F.min(F.when(F.col("error").isNotNull(), F.col("line_no"))).alias("first_bad_line")
    )
    # Kept apart from the landing folder: files that arrive from here on belong to the next run.
    files = files.select("file_name", load_day("file_name").alias("load_day"), "row_num", "bad_lines", "first_bad_line", F.lit(number).alias("load_no")).checkpoint()
    if not files.isEmpty():
        accepted = files.where("bad_lines = 0").select("file_name", "load_no", "load_day")
        _put(checked.join(accepted, "file_name").select("name", "age", "load_no", "load_day"), target, fmt, "load_no", "load_day")
        _put(files, ledger, "parquet", "load_no")
    return daily_loads(spark, ledger)


def loaded_people(spark, target: str, fmt: str = "orc") -> DataFrame:
    """``name, age, load_no, load_day`` of every loaded row."""
    return spark.read.schema(PEOPLE_SCHEMA).format(fmt).load(target)


def rejected_people_files(spark, ledger: str) -> DataFrame:
    """``file_name, load_day, bad_lines, first_bad_line`` of every file that was turned away."""
    known = read_ledger(spark, ledger)
    known = known if known is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    return known.where("bad_lines > 0").select("file_name", "load_day", "bad_lines", "first_bad_line")


def daily_loads(spark, ledger: str) -> DataFrame:
    """One row per run and day: ``load_no, load_day, accepted_files, rejected_files, added_rows, target_rows``.

    ``target_rows`` is what the target held after that day; the days of a run count in ascending
    order, files without a day first.
    """
    known = read_ledger(spark, ledger)
    known = known if known is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    good = F.col("bad_lines") == 0
    days = known.groupBy("load_no", "load_day").agg(
        F.count_if(good).alias("accepted_files"), F.count_if(~good).alias("rejected_files"), sum_or_zero(F.when(good, F.col("row_num"))).alias("added_rows")
    )
    # As many rows as there were days to load.
    return days.withColumn("target_rows", F.expr("sum(added_rows) OVER (ORDER BY load_no, load_day NULLS FIRST)"))


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# It restates the log of a first load; the tests compare the job with it.

LOAD_PEOPLE_DAILY_SQL = r"""
WITH checked AS (
  SELECT file_name, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM person_lines
), files AS (
  SELECT file_name, nullif(regexp_extract(file_name, '/d=([0-9]{8})', 1), '') AS load_day, count(*) AS n,
    bool_and(coalesce(len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false)) AS good
  FROM checked GROUP BY file_name
), days AS (
  SELECT load_day, count_if(good)::BIGINT AS accepted_files, count_if(NOT good)::BIGINT AS rejected_files, coalesce(sum(n) FILTER (WHERE good), 0)::BIGINT AS added_rows
  FROM files GROUP BY load_day
)
SELECT *, (sum(added_rows) OVER (ORDER BY load_day NULLS FIRST))::BIGINT AS target_rows FROM days
"""
