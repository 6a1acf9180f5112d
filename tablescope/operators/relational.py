"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Table-name patterns of throwaway tables (SQL LIKE: '_' matches any one
# character, so 'temp_%' also matches 'template_x'; 'tmp_x' does not match).
THROWAWAY_PATTERNS = ("select_sql_temp_table%", "temp_%")


def col(name: str) -> Column:
    """A column by exact name, quoted so dots and spaces are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_name(name: str) -> str:
    """``name`` quoted as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches_any_like(c: Column, patterns: Iterable[str] = THROWAWAY_PATTERNS) -> Column:
    """True when ``c`` is LIKE any of ``patterns`` (case-sensitive)."""
    return reduce(lambda a, b: a | b, [c.like(p) for p in patterns])


def exclude_like(df: DataFrame, column: str, patterns: Iterable[str] = THROWAWAY_PATTERNS) -> DataFrame:
    """Rows whose ``column`` is NOT LIKE any pattern (NULL names are dropped too)."""
    return df.where(~matches_any_like(F.col(column), patterns))


def drop_prefixed(df: DataFrame, column: str, prefix: str = "#") -> DataFrame:
    """Rows whose ``column`` does not start with ``prefix`` (NULLs are kept)."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.startswith(prefix))


def is_blank(c: Column) -> Column:
    """NULL, empty, or only Unicode white space (ideographic space included)."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates.

    Halves are stacked first, so that the plan of thousands of frames stays shallow.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    if len(frames) == 1:
        return frames[0]
    half = len(frames) // 2
    return union_all(frames[:half]).unionByName(union_all(frames[half:]))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Row 1 per key under ``order_by`` (``row_number() = 1``).

    Spark plans this with a per-partition group limit before the shuffle. For
    keys that may be heavily skewed prefer :func:`latest_per_key`, which is a
    partial aggregate.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_key: Column) -> DataFrame:
    """For each key the row with the greatest ``order_key``, via ``max_by``.

    ``max_by`` is combined map-side, so each partition sends one row per key
    to the shuffle no matter how many rows a key holds. Ties on ``order_key``
    resolve to any one of the tied rows.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[col(c) for c in others]), order_key).alias("__best")
    out = df.groupBy(*[col(k) for k in keys]).agg(best)
    return out.select(*[col(k) for k in keys], *[F.col("__best").getField(c).alias(c) for c in others]).select(
        *[col(c) for c in df.columns]
    )


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows within each key from 1 in ``order_by`` order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def cluster_sort(df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """``DISTRIBUTE BY by SORT BY order_by``: co-locate and sort within partitions."""
    return df.repartition(*[F.col(b) for b in by]).sortWithinPartitions(*order_by)


def count_by(df: DataFrame, key: Column | str, name: str = "count") -> DataFrame:
    """Rows per key (NULL keys form one group), combined map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
