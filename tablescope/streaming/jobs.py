"""The streaming jobs.

* :func:`stream_word_count` - word counts over arriving text lines;
* :func:`stream_key_counts` - running row count per key;
* :func:`stream_key_average` - running mean per key;
* :func:`stream_arrival_delays` - how many days late each day's rows arrive;
* :func:`stream_fill_rate` - running fill rate of every column;
* :func:`stream_ingest_people` - load person files as they arrive, each file
  accepted or rejected whole.

Each job processes the files present and stops, or with ``every`` keeps running
and picks up new files at that interval until stopped. The aggregating jobs keep
their totals in the state store and write the keys that a batch changes to a log
(``streaming.changes``), which ``read_results`` turns into the result table. Late rows
simply add to their key's totals: nothing is windowed by event time, so nothing is
dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.percent import raw_percent
from tablescope.operators.profile import count_expressions, unpivot_expression
from tablescope.operators.relational import sql_name
from tablescope.plans.people import rejected_files, validate_people_lines
from tablescope.plans.words import tokens
from tablescope.sources.files import read_if_exists
from tablescope.streaming.changes import read_results, write_changes
from tablescope.streaming.core import run_to_end


def stream_word_count(
    stream: DataFrame, result: str, checkpoint: str, column: str = "value", every: str | None = None
) -> DataFrame:
    """Maintain ``(word, count)`` at ``result`` over a stream of text lines."""
    counts = tokens(stream, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_to_end(counts, checkpoint, write_changes(result, ["word"]), every=every)
    return read_results(stream.sparkSession, result, ["word"], counts.schema)


def stream_key_counts(
    stream: DataFrame, result: str, checkpoint: str, key: str = "name", every: str | None = None
) -> DataFrame:
    """Maintain ``(key, cnt)`` at ``result``: rows per exact key, NULL a group."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    run_to_end(counts, checkpoint, write_changes(result, [key]), every=every)
    return read_results(stream.sparkSession, result, [key], counts.schema)


def stream_key_average(
    stream: DataFrame,
    result: str,
    checkpoint: str,
    key: str = "name",
    value: str = "score",
    every: str | None = None,
) -> DataFrame:
    """Maintain ``(key, avg_<value>)`` at ``result``: mean of non-NULL values per key."""
    means = stream.groupBy(key).agg(F.avg(value).alias(f"avg_{value}"))
    run_to_end(means, checkpoint, write_changes(result, [key]), every=every)
    return read_results(stream.sparkSession, result, [key], means.schema)


def stream_arrival_delays(
    stream: DataFrame,
    result: str,
    checkpoint: str,
    recorded: str = "recorded_at",
    loaded: str = "loaded_at",
    every: str | None = None,
) -> DataFrame:
    """Maintain ``(recorded_day, delay_days, row_count)`` at ``result``.

    ``delay_days`` is the number of whole 24-hour periods from ``recorded`` to ``loaded``, rounded
    down, so rows loaded just before they were recorded have -1. Rows without either
    time form a group of their own, with a null for what can't be told.
    """
    delays = stream.selectExpr(f"CAST({sql_name(recorded)} AS DATE) AS recorded_day", f"{sql_name(loaded)} - {sql_name(recorded)} AS delay").selectExpr(
        # The days of an interval are cut towards zero; a negative rest makes one more day.
        "recorded_day", "CAST(extract(DAY FROM delay) - IF(delay < make_dt_interval(extract(DAY FROM delay)), 1, 0) AS INT) AS delay_days"
    )
    counts = delays.groupBy("recorded_day", "delay_days").agg(F.count(F.lit(1)).alias("row_count"))
    keys = ["recorded_day", "delay_days"]
    run_to_end(counts, checkpoint, write_changes(result, keys), every=every)
    return read_results(stream.sparkSession, result, keys, counts.schema)


def stream_fill_rate(
    stream: DataFrame, result: str, checkpoint: str, exclude=("pt",), every: str | None = None
) -> DataFrame:
    """Maintain ``(column_name, total_num, unempty_num, saturation)`` at ``result``.

    The running state is one row of counters (``count(1)`` and ``count(c)``
    per column); each batch unpivots it into one row per column.
    """
    excluded = set(exclude)
    fields = [(pos, c) for pos, c in enumerate(stream.columns) if c not in excluded]
    running = stream.selectExpr(*count_expressions([c for _, c in fields]))

    def unpivot(batch: DataFrame) -> DataFrame:
        rows = batch.selectExpr("__total AS total_num", unpivot_expression(fields)).where("column_name IS NOT NULL")
        return rows.select(
            "column_name",
            "total_num",
            "unempty_num",
            raw_percent("unempty_num", "total_num").alias("saturation"),
        )

    run_to_end(running, checkpoint, write_changes(result, ["column_name"], prepare=unpivot), every=every)
    return read_results(stream.sparkSession, result, ["column_name"])


def stream_ingest_people(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    rejected: str | None = None,
    column: str = "value",
    file_column: str = "file_name",
    every: str | None = None,
) -> DataFrame:
    """Load arriving ``name age`` lines into ``target``, a file at a time, all or nothing.

    Each micro-batch's valid lines are written to ``target/load_batch=<batch id>`` with
    dynamic partition overwrite, so a batch replayed after a restart replaces its own
    output instead of adding to it. Files with an invalid line are recorded the same way
    under ``rejected`` (by default ``<target>_rejected``). A file's lines may arrive in several
    batches: one bad line, early or late, keeps all of them out of the
    result. Returns the loaded ``(name, age)`` rows, see :func:`streamed_people`.
    """
    rejected = rejected or f"{target.rstrip('/')}_rejected"

    def load(batch: DataFrame, batch_id: int) -> None:
        checked = validate_people_lines(batch, column, keys=(file_column, "line_no"))
        tag = F.lit(int(batch_id)).alias("load_batch")
        bad = rejected_files(checked, file_column).select(file_column, "bad_lines", "first_bad_line", tag)
        rows = checked.join(bad.select(file_column), file_column, "left_anti").select("name", "age", file_column, tag)
        # Rejections first: a stop in between then never shows lines of a rejected file.
        for part, folder, kind in ((bad, rejected, "parquet"), (rows, target, fmt)):
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").format(kind).save(folder)

    run_to_end(stream, checkpoint, load, output_mode="append", every=every)
    return streamed_people(stream.sparkSession, target, rejected, fmt, file_column)


def streamed_people(spark: SparkSession, target: str, rejected: str, fmt: str = "parquet", file_column: str = "file_name") -> DataFrame:
    """``(name, age)`` of every line of the files that no batch has rejected."""
    name = sql_name(file_column)
    if read_if_exists(spark, target, "text") is None:
        return spark.createDataFrame([], "name string, age int")
    rows = spark.read.schema(f"name string, age int, {name} string").format(fmt).load(target)
    bad = spark.read.schema(f"{name} string").parquet(rejected)
    return rows.join(bad, file_column, "left_anti").select("name", "age")


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

STREAM_FILL_RATE_SQL = r"""
WITH p AS (SELECT * FROM (UNPIVOT (SELECT count(*) AS total_num, count(COLUMNS(* EXCLUDE (pt))) FROM member_profile)
  ON COLUMNS(* EXCLUDE (total_num)) INTO NAME column_name VALUE unempty_num))
SELECT column_name, total_num::BIGINT AS total_num, unempty_num::BIGINT AS unempty_num, CASE WHEN unempty_num = total_num THEN '100.00%' ELSE (unempty_num::DOUBLE / total_num * 100)::VARCHAR || '%' END AS saturation FROM p
"""

ARRIVAL_DELAYS_SQL = r"""
SELECT recorded_at::DATE AS recorded_day, floor((epoch_us(loaded_at) - epoch_us(recorded_at)) / 86400000000)::INT AS delay_days, count(*)::BIGINT AS row_count
FROM score_rows GROUP BY ALL
"""
