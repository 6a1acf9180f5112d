"""Per-name and per-subject statistics over a score feed.

All of these are built-in aggregates, combined within each partition before
the shuffle, so a name holding a large share of the rows does not concentrate
work in one task. Spark's aggregate semantics match what the jobs promise:
NULLs are skipped, a NaN makes a mean NaN, NaN sorts above every number (so it
wins ``max``), and NULL keys form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.aggregates import average, string_count
from tablescope.functions.strings import append_suffix, fold_case
from tablescope.functions.udaf import Aggregator, Average, aggregate


def name_counts(df: DataFrame, key: str = "name") -> DataFrame:
    """``(name, cnt)``: rows per exact name."""
    return df.groupBy(key).agg(string_count(key).alias("cnt"))


def name_counts_ignore_case(df: DataFrame, key: str = "name") -> DataFrame:
    """``(name_upper, cnt)``: rows per upper-cased name (white space kept)."""
    return df.groupBy(fold_case(key).alias("name_upper")).agg(string_count().alias("cnt"))


def score_average(df: DataFrame, key: str = "name", value: str = "score") -> DataFrame:
    """``(name, avg_score)``: mean of non-NULL scores per exact name."""
    return df.groupBy(key).agg(average(value).alias("avg_score"))


class SteppedAverage(Average):
    """The mean by the four methods alone, as an aggregate of a user's own runs."""

    update_functions = merge_functions = None


def custom_average(
    df: DataFrame, key: str = "subject", value: str = "score", agg: Aggregator | None = None
) -> DataFrame:
    """``(subject, avg_score)`` computed by a user-style mergeable aggregate."""
    return aggregate(df, [key], value, agg or SteppedAverage(), result_name="avg_score")


def name_score_summary(df: DataFrame, key: str = "name", value: str = "score") -> DataFrame:
    """Per name: rows, scored rows, mean, lowest and highest score, in one pass."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(value).alias("score_count"),
        F.avg(value).alias("avg_score"),
        F.min(value).alias("min_score"),
        F.max(value).alias("max_score"),
    )


def names_with_suffix(df: DataFrame, suffix: str = "_ok") -> DataFrame:
    """``name, age, score`` with ``name_suffixed`` appended."""
    return df.select("name", "age", "score", append_suffix("name", suffix).alias("name_suffixed"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

NAMES_WITH_SUFFIX_SQL = r"""
SELECT name, age, score, name || '_ok' AS name_suffixed FROM score_rows
"""

NAME_COUNTS_SQL = r"""
SELECT name, count(*)::BIGINT AS cnt FROM score_rows GROUP BY name
"""

NAME_COUNTS_IGNORE_CASE_SQL = r"""
SELECT upper(replace(name, 'ß', 'SS')) AS name_upper, count(*)::BIGINT AS cnt FROM score_rows GROUP BY 1
"""

SCORE_AVERAGE_SQL = r"""
SELECT name, CASE WHEN count(score) FILTER (WHERE isnan(score)) > 0 THEN 'NaN'::DOUBLE ELSE avg(score) END AS avg_score FROM score_rows GROUP BY name
"""

CUSTOM_AVERAGE_SQL = r"""
SELECT subject, CASE WHEN count(score) FILTER (WHERE isnan(score)) > 0 THEN 'NaN'::DOUBLE ELSE avg(score) END AS avg_score FROM score_rows GROUP BY subject
"""

NAME_SCORE_SUMMARY_SQL = r"""
SELECT name, count(*)::BIGINT AS row_count, count(score)::BIGINT AS score_count,
  CASE WHEN count(score) FILTER (WHERE isnan(score)) > 0 THEN 'NaN'::DOUBLE ELSE avg(score) END AS avg_score,
  min(score) AS min_score, max(score) AS max_score FROM score_rows GROUP BY name
"""

DEDUPE_ROWS_SQL = r"""
SELECT DISTINCT * FROM score_rows
"""
