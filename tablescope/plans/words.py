"""Word counts, value counts and text splitting.

Tokens follow ``String.split`` on a comma (see ``functions.text``): trailing
empty tokens are dropped, an empty line is one empty token, and tokens are
kept exactly as written (no trimming, case folding or normalisation).

Counting is ``explode`` + ``groupBy().count()``: the count is combined within
each partition before the shuffle, so a very frequent token costs one row per
partition, not one per occurrence.
"""

from __future__ import annotations

from math import ceil

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.text import split_tokens
from tablescope.sources.files import first_column, read_if_exists, read_text
from tablescope.sources.sinks import ensure_disjoint, write_format, write_text


def tokens(df: DataFrame, column: str = "value", pattern: str = ",", *, regex: bool = False) -> DataFrame:
    """One row per token, column ``word``; NULL lines give no tokens."""
    return df.select(F.explode(split_tokens(F.col(column), pattern, regex=regex)).alias("word"))


def word_count(df: DataFrame, column: str = "value", pattern: str = ",") -> DataFrame:
    """``(word, count)`` over the tokens of ``column``."""
    return tokens(df, column, pattern).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_sorted(df: DataFrame, column: str = "value", pattern: str = ",") -> DataFrame:
    """Word counts, most frequent first, ties by word in code-point order."""
    return word_count(df, column, pattern).orderBy(F.col("count").desc(), F.col("word").asc())


def word_count_text(spark: SparkSession, source: str, target: str, pattern: str = ",") -> DataFrame:
    """Count words of a text source and write ``(word,count)`` lines to ``target``.

    The target folder is replaced; a target overlapping the source is refused.
    Returns the counts read back from the written lines.
    """
    ensure_disjoint(source, target)
    counts = word_count(read_text(spark, source), "value", pattern)
    write_text(counts, target, "(%s,%s)", mode="overwrite")
    return read_count_lines(spark, target)


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(word,count)`` text lines back into ``(word, count)``."""
    lines = read_text(spark, path)
    pattern = r"(?s)^\((.*),([0-9]+)\)\z"
    parts = F.regexp_extract("value", pattern, 1), F.regexp_extract("value", pattern, 2)
    return lines.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def word_count_columnar(spark: SparkSession, source: str, target: str, fmt: str = "parquet", pattern: str = ",") -> DataFrame:
    """Word count over column 0 of a Parquet or ORC table, written back in ``fmt``.

    Only the first column is read (the scan's read schema holds just it). The
    target is replaced; a target overlapping the source is refused. Returns the
    written ``(word, count)`` table.
    """
    ensure_disjoint(source, target)
    lines = first_column(spark.read.format(fmt).load(source))
    write_format(word_count(lines, "value", pattern), target, fmt, "overwrite")
    return spark.read.format(fmt).load(target)


def value_count(df: DataFrame, position: int = 0) -> DataFrame:
    """Frequency of whole values of column ``position`` as text (NULL is a group)."""
    values = first_column(df, position, "value")
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def value_count_path(spark: SparkSession, path: str, fmt: str = "parquet", position: int = 0) -> DataFrame | None:
    """:func:`value_count` of a Parquet or ORC path, or None when it does not exist."""
    df = read_if_exists(spark, path, fmt)
    return None if df is None else value_count(df, position)


def pattern_is_valid(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` compiles as a Java regular expression."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except IllegalArgumentException:
        return False


def split_to_rows(df: DataFrame, pattern: str, column: str = "value", keys=("file_name", "line_no")) -> DataFrame:
    """One row per piece of ``column`` split on the regular expression ``pattern``.

    Columns: ``keys..., pos, word`` with ``pos`` the 0-based piece position.
    Trailing empty pieces are dropped; an invalid pattern gives no rows.
    """
    spark = df.sparkSession
    keep = [F.col(k) for k in keys]
    if not pattern_is_valid(spark, pattern):
        return df.select(*keep, F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("word")).where(
            F.lit(False)
        )
    pieces = split_tokens(F.col(column), pattern, regex=True)
    return df.select(*keep, F.posexplode(pieces).alias("pos", "word"))


def approx_distinct_words(df: DataFrame, column: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (relative error ``rsd``)."""
    return tokens(df, column).agg(F.approx_count_distinct("word", rsd).alias("approx_distinct"))


def approx_frequent_words(
    df: DataFrame,
    column: str = "value",
    support: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Words making up at least ``support`` of all ``N`` tokens, with estimated counts.

    One aggregate holds a frequent-items sketch and ``N``, so the lines are scanned once
    and a partition sends on a sketch of fixed size. Estimates are off by at most
    ``error * N``. Every word with ``support * N`` occurrences is reported; none below
    ``(support - 2 * error) * N`` is.
    """
    # No more words than this can be as frequent; the sketch errs by 3.5 / its size.
    most, size = ceil(1 / (support - error)), ceil(3.5 / error)
    sketch = F.expr(f"approx_top_k(word, {most}, {max(most, size)})")
    found = tokens(df, column).agg(sketch.alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select(F.explode("top").alias("top"), "n")
        .where(F.col("top.count") >= F.lit(support - error) * F.col("n"))
        .select(F.col("top.item").alias("word"), F.col("top.count").alias("approx_count"))
    )


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ','), ',') END) AS word FROM word_lines) GROUP BY word
"""

SPLIT_TO_ROWS_SQL = r"""
WITH s AS (
  SELECT file_name, line_no, regexp_split_to_array(value, '[ \t\n\v\f\r]*,[ \t\n\v\f\r]*') AS parts FROM word_lines
), t AS (
  SELECT file_name, line_no,
    CASE WHEN len(parts) = 1 THEN parts
         ELSE parts[1:len(parts) - coalesce(list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) - 1, len(parts))]
    END AS kept
  FROM s
)
SELECT file_name, line_no, (i - 1)::INT AS pos, kept[i] AS word
FROM (SELECT file_name, line_no, kept, unnest(generate_series(1, len(kept))) AS i FROM t WHERE len(kept) > 0)
"""

VALUE_COUNT_SQL = r"""
SELECT member_id::VARCHAR AS value, count(*)::BIGINT AS count FROM member_profile GROUP BY 1
"""
