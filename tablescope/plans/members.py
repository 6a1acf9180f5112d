"""Jobs over a wide member snapshot: latest rows, attribute pairs, value and
distinct counts, and SQL access to the registered functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.registry import register_suffix, register_upper
from tablescope.functions.text import explode_pairs
from tablescope.operators.relational import col, latest_per_key, sql_name, sql_string

# Text columns of the member snapshot whose value frequencies are reported.
MEMBER_TEXT_COLUMNS = (
    "member_name", "gender", "mobile", "email", "city", "ext_attrs", "remark", "legacy_code", "pt",
)


def latest_member_rows(df: DataFrame, key: str = "member_id", updated: str = "updated_at", day: str = "pt") -> DataFrame:
    """The newest row of each member: greatest ``updated`` (NULL last), then ``day``.

    Uses ``max_by`` over ``(updated is not null, updated, day)``, a partial
    aggregate: a member with very many rows never lands whole in one task.
    Rows still tied are broken by a hash of the whole row, so the pick does
    not depend on partitioning or row order.
    """
    row_hash = F.xxhash64(*[col(c) for c in df.columns])
    order_key = F.struct(F.col(updated).isNotNull(), F.col(updated), F.col(day), row_hash)
    return latest_per_key(df, [key], order_key)


def explode_attr_pairs(df: DataFrame, column: str = "ext_attrs", key: str = "member_id") -> DataFrame:
    """One row per ``k:v`` pair of ``column``: ``key, col1, col2``."""
    return df.select(col(key), F.inline(explode_pairs(F.col(column))))


def kv_key_counts(df: DataFrame, column: str = "ext_attrs") -> DataFrame:
    """``(attr_key, cnt)``: pairs per attribute key (NULL keys form one group)."""
    pairs = df.select(F.inline(explode_pairs(F.col(column))))
    return pairs.groupBy(F.col("col1").alias("attr_key")).agg(F.count(F.lit(1)).alias("cnt"))


def column_value_counts(df: DataFrame, columns: Sequence[str] = MEMBER_TEXT_COLUMNS) -> DataFrame:
    """``(column_name, value, cnt)`` for every listed column, in one scan.

    Each row is unpivoted into one ``(column, value)`` pair per column and
    counted; the count is combined map-side, so a value shared by most rows
    costs one row per partition.
    """
    pairs = "stack({n}, {args}) AS (column_name, value)".format(
        n=len(columns),
        args=", ".join(f"{sql_string(c)}, CAST({sql_name(c)} AS STRING)" for c in columns),
    )
    return df.selectExpr(pairs).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _unpivot_counts(row_df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias(out)) for i, c in enumerate(columns)]
    )
    return row_df.select(F.inline(entries))


def column_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, distinct_count)``: exact distinct non-NULL values per column.

    One query with a ``count(DISTINCT c)`` per column; Spark plans it as one
    scan expanded per column and aggregated in two map-side-combined steps.
    """
    columns = list(columns or df.columns)
    row = df.selectExpr(*[f"count(DISTINCT {sql_name(c)}) AS __c{i}" for i, c in enumerate(columns)])
    return _unpivot_counts(row, columns, "distinct_count")


def approx_column_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """``(column_name, approx_distinct)``: HyperLogLog++ estimates per column, one scan.

    Every value is first reduced to its 64-bit hash (NULL stays NULL) and the
    row is unpivoted into ``(column_name, hash)`` pairs, so one HyperLogLog
    sketch per column is kept per partition and merged after a tiny shuffle.
    (One aggregate holding a sketch per column would carry thousands of
    buffer fields per row, which is far slower.) The estimate depends only on
    the set of values, not on row order or partitioning.
    """
    columns = list(columns or df.columns)
    pairs = "stack({n}, {args}) AS (column_name, h)".format(
        n=len(columns),
        args=", ".join(
            f"{sql_string(c)}, CASE WHEN {sql_name(c)} IS NULL THEN NULL ELSE xxhash64({sql_name(c)}) END"
            for c in columns
        ),
    )
    sketches = df.selectExpr(pairs).groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(sketches, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def sql_named_functions(spark: SparkSession, df: DataFrame, view: str = "member_profile", suffix: str = "_ok") -> DataFrame:
    """Call ``toup`` and ``sparkudf`` by name from SQL over ``df`` registered as ``view``."""
    register_upper(spark)
    register_suffix(spark, suffix)
    df.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT member_id, toup(member_name) AS name_upper, sparkudf(member_name) AS name_suffixed FROM `{view}`"
    )


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

LATEST_MEMBER_ROWS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC NULLS LAST, pt DESC) AS rn
FROM member_profile) WHERE rn = 1
"""

EXPLODE_ATTR_PAIRS_SQL = r"""
WITH pieces AS (
  SELECT member_id, unnest(CASE WHEN ext_attrs = '' THEN [''] WHEN rtrim(ext_attrs, ';') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(ext_attrs, ';'), ';') END) AS piece
  FROM member_profile WHERE ext_attrs IS NOT NULL
), parts AS (
  SELECT member_id, CASE WHEN piece = '' THEN [''] WHEN rtrim(piece, ':') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(piece, ':'), ':') END AS p FROM pieces
)
SELECT member_id, p[1] AS col1, p[2] AS col2 FROM parts
"""

KV_KEY_COUNTS_SQL = r"""
WITH pieces AS (
  SELECT member_id, unnest(CASE WHEN ext_attrs = '' THEN [''] WHEN rtrim(ext_attrs, ';') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(ext_attrs, ';'), ';') END) AS piece
  FROM member_profile WHERE ext_attrs IS NOT NULL
), parts AS (
  SELECT member_id, CASE WHEN piece = '' THEN [''] WHEN rtrim(piece, ':') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(piece, ':'), ':') END AS p FROM pieces
)
SELECT p[1] AS attr_key, count(*)::BIGINT AS cnt FROM parts GROUP BY 1
"""

COLUMN_VALUE_COUNTS_SQL = r"""
SELECT 'member_name' AS column_name, member_name::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY member_name
UNION ALL SELECT 'gender' AS column_name, gender::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY gender
UNION ALL SELECT 'mobile' AS column_name, mobile::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY mobile
UNION ALL SELECT 'email' AS column_name, email::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY email
UNION ALL SELECT 'city' AS column_name, city::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY city
UNION ALL SELECT 'ext_attrs' AS column_name, ext_attrs::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY ext_attrs
UNION ALL SELECT 'remark' AS column_name, remark::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY remark
UNION ALL SELECT 'legacy_code' AS column_name, legacy_code::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY legacy_code
UNION ALL SELECT 'pt' AS column_name, pt::VARCHAR AS value, count(*)::BIGINT AS cnt FROM member_profile GROUP BY pt
"""

COLUMN_DISTINCT_COUNTS_SQL = r"""
SELECT column_name, distinct_count::BIGINT AS distinct_count FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM member_profile)
  ON COLUMNS(*) INTO NAME column_name VALUE distinct_count)
"""

SQL_NAMED_FUNCTIONS_SQL = r"""
SELECT member_id, upper(replace(coalesce(member_name, ''), 'ß', 'SS')) AS name_upper, member_name || '_ok' AS name_suffixed FROM member_profile
"""
