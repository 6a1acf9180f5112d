"""Readiness gates: wait until one table, or all of several, hold enough rows.

Each round re-creates the DataFrame with ``load()`` so the count sees new
files, and counts it with a Spark aggregate (a Parquet count reads only file
footers). The first count happens before any wait; the gate fails when the
timeout passes first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.relational import union_all
from tablescope.sources.tables import MissingTableError


class NotReadyError(TimeoutError):
    """The table did not reach the required row count in time."""


def readiness(df: DataFrame, min_rows: int) -> DataFrame:
    """One row ``(row_count, ready)`` for ``df`` as it is now."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") >= F.lit(min_rows)).alias("ready")
    )


def jdbc_count(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A one-row DataFrame holding ``COUNT(*)`` of ``table``, computed by the database.

    Use with ``wait_until_ready(..., counted=True)`` so each round moves one
    number instead of the table.
    """
    query = f"(SELECT COUNT(*) AS row_count FROM {table}) c"
    return spark.read.jdbc(url, query, properties=dict(properties or {}))


def wait_until_ready(
    load: Callable[[], DataFrame],
    min_rows: int = 3,
    interval: float = 3.0,
    timeout: float = 60.0,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.monotonic,
    counted: bool = False,
) -> DataFrame:
    """Count ``load()`` every ``interval`` seconds until it has ``min_rows`` rows.

    With ``counted`` the loader already returns a one-row count (for example
    :func:`jdbc_count`) and its first value is used. Returns the one-row
    ``(row_count, ready)`` result; raises :class:`NotReadyError` when
    ``timeout`` seconds pass first.
    """
    deadline = clock() + timeout
    while True:
        df = load()
        count = int(df.first()[0]) if counted else df.count()
        if count >= min_rows:
            spark = df.sparkSession
            return spark.createDataFrame([(int(count), True)], "row_count bigint, ready boolean")
        left = deadline - clock()
        if left <= 0:
            raise NotReadyError(f"only {count} of {min_rows} rows after {timeout} s")
        sleep(min(interval, left))


def table_counts(spark: SparkSession, source, names) -> dict[str, int]:
    """Rows of each named table of ``source`` now, counted in one job; a table that doesn't exist yet has none."""
    frames = []
    for name in names:
        try:
            counted = source.count(name) if hasattr(source, "count") else source.load(name).agg(F.count(F.lit(1)).alias("row_count"))
        except MissingTableError:
            continue
        frames.append(counted.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count")))
    found = {row.table_name: row.row_count for row in union_all(frames).collect()} if frames else {}
    return {name: found.get(name, 0) for name in names}


def wait_for_tables(
    spark: SparkSession,
    source,
    least: Mapping[str, int],
    interval: float = 3.0,
    timeout: float = 60.0,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.monotonic,
) -> DataFrame:
    """Hold until every table of ``source`` has its least row count in one and the same round.

    ``source`` is any table source (``sources.tables``, ``sources.jdbc``). The first round comes
    before any wait; others follow every ``interval`` seconds and count all tables afresh, so a
    table that has shrunk again holds the gate. Returns ``table_name, row_count, ready``, one row
    per table; raises :class:`NotReadyError`, which names each short table, when
    ``timeout`` seconds pass first.
    """
    deadline = clock() + timeout
    while True:
        counts = table_counts(spark, source, least)
        short = {name: n for name, n in counts.items() if n < least[name]}
        if not short:
            return spark.createDataFrame([(name, n, True) for name, n in counts.items()], "table_name string, row_count bigint, ready boolean")
        left = deadline - clock()
        if left <= 0:
            listed = ", ".join(f"{name} has {n} of {least[name]} rows" for name, n in short.items())
            raise NotReadyError(f"not ready after {timeout} s: {listed}")
        sleep(min(interval, left))


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

READINESS_SQL = r"""
SELECT count(*)::BIGINT AS row_count, true AS ready FROM score_rows
"""

SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, true AS ready FROM {name}"
    for name in ("member_profile", "score_rows", "word_lines", "person_lines", "person_json", "member_tags_wide")
)
