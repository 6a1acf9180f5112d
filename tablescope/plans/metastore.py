"""Jobs over a Hive metastore extract.

The extract is six relational tables (``dbs``, ``tbls``, ``table_params``,
``sds``, ``columns_v2``, ``partition_keys``) read from any source: a folder of
files, the session catalog, or the metastore database over JDBC. Joins follow
the metastore's keys::

    tbls.db_id -> dbs.db_id        tbls.sd_id -> sds.sd_id
    sds.cd_id  -> columns_v2.cd_id table_params.tbl_id / partition_keys.tbl_id -> tbls.tbl_id

Every job is a single declarative plan. Per-key counts (columns per ``cd_id``,
partition keys per table) are aggregated before they are joined, so no join
multiplies rows, and the optimizer chooses the join strategies from sizes it
measures (adaptive execution turns small sides into broadcasts at run time).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.relational import THROWAWAY_PATTERNS, is_blank, matches_any_like, union_all
from tablescope.sources.jdbc import read_jdbc

METASTORE_TABLES = ("dbs", "tbls", "table_params", "sds", "columns_v2", "partition_keys")

# Key column each metastore table is split on when it is read over JDBC.
METASTORE_KEYS = {
    "dbs": "db_id",
    "tbls": "tbl_id",
    "table_params": "tbl_id",
    "sds": "sd_id",
    "columns_v2": "cd_id",
    "partition_keys": "tbl_id",
}


@dataclass
class Metastore:
    """The six metastore tables as DataFrames."""

    dbs: DataFrame
    tbls: DataFrame
    table_params: DataFrame
    sds: DataFrame
    columns_v2: DataFrame
    partition_keys: DataFrame

    @classmethod
    def from_source(cls, source) -> Metastore:
        """Load each table by name from a table source (see ``sources.tables``)."""
        return cls(**{name: source.load(name) for name in METASTORE_TABLES})

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Metastore:
        return cls(**{name: frames[name] for name in METASTORE_TABLES})


def throwaway(name, patterns: Sequence[str] = THROWAWAY_PATTERNS):
    """True for throwaway table names (LIKE any pattern); NULL for a NULL name."""
    return matches_any_like(name, patterns)


def tables_of(meta: Metastore, database: str | None = None, kept_only: bool = True) -> DataFrame:
    """Tables whose ``db_id`` matches a database, with ``database_name``.

    ``database`` restricts to one database by name; ``kept_only`` drops
    throwaway names (a NULL name is not kept either).
    """
    dbs = meta.dbs.select("db_id", F.col("name").alias("database_name"))
    if database is not None:
        dbs = dbs.where(F.col("database_name") == F.lit(database))
    tables = meta.tbls.join(dbs, "db_id")
    if kept_only:
        tables = tables.where(~throwaway(F.col("tbl_name")))
    return tables


def table_comments(meta: Metastore) -> DataFrame:
    """``(tbl_id, table_comment)``: the value of each table's ``comment`` parameter."""
    return (
        meta.table_params.where(F.col("param_key") == F.lit("comment"))
        .groupBy("tbl_id")
        .agg(F.max("param_value").alias("table_comment"))
    )


def _storage(meta: Metastore) -> DataFrame:
    return meta.sds.select("sd_id", "cd_id")


def _columns(meta: Metastore) -> DataFrame:
    return meta.columns_v2.select(
        "cd_id", "column_name", F.col("comment").alias("column_comment"), "type_name", "integer_idx"
    )


def columns_per_cd(meta: Metastore) -> DataFrame:
    """``(cd_id, column_count, uncommented_count)`` aggregated before any join."""
    return meta.columns_v2.groupBy("cd_id").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(is_blank(F.col("comment"))).alias("uncommented_count"),
    )


def data_dictionary(meta: Metastore, database: str | None = None, ordered: bool = True) -> DataFrame:
    """One row per column of each kept table, with table and column comments.

    Columns: ``database_name, table_name, table_comment, column_name,
    column_comment, integer_idx``. ``database`` limits it to one database.
    Tables whose ``sd_id`` or ``cd_id`` is NULL or unmatched give no rows;
    a table without a ``comment`` parameter has a NULL ``table_comment``.
    Partition keys are not included. With ``ordered`` rows are sorted by
    database, table name and position.
    """
    tables = tables_of(meta, database).join(table_comments(meta), "tbl_id", "left")
    rows = tables.join(_storage(meta), "sd_id").join(_columns(meta), "cd_id")
    out = rows.select(
        "database_name",
        F.col("tbl_name").alias("table_name"),
        "table_comment",
        "column_name",
        "column_comment",
        "integer_idx",
    )
    if ordered:
        out = out.orderBy("database_name", "table_name", "integer_idx")
    return out


def describe_all_tables(meta: Metastore) -> DataFrame:
    """Every table's data columns in order, then its partition columns, with types.

    Partition columns are numbered after the data columns:
    ``position = data column count + integer_idx``.
    """
    tables = tables_of(meta, kept_only=False).select("tbl_id", "sd_id", "database_name", "tbl_name")
    with_cd = tables.join(_storage(meta), "sd_id", "left")
    data_cols = with_cd.join(_columns(meta), "cd_id").select(
        "database_name",
        F.col("tbl_name").alias("table_name"),
        "column_name",
        F.col("type_name").alias("data_type"),
        F.col("integer_idx").cast("int").alias("position"),
        F.lit(False).alias("is_partition"),
    )
    widths = with_cd.join(columns_per_cd(meta).select("cd_id", "column_count"), "cd_id", "left").select(
        "tbl_id", F.coalesce("column_count", F.lit(0)).alias("data_columns")
    )
    part_cols = (
        tables.join(meta.partition_keys, "tbl_id")
        .join(widths, "tbl_id", "left")
        .select(
            "database_name",
            F.col("tbl_name").alias("table_name"),
            F.col("pkey_name").alias("column_name"),
            F.col("pkey_type").alias("data_type"),
            (F.coalesce("data_columns", F.lit(0)) + F.col("integer_idx")).cast("int").alias("position"),
            F.lit(True).alias("is_partition"),
        )
    )
    return data_cols.unionByName(part_cols)


def table_catalog_summary(meta: Metastore) -> DataFrame:
    """One line per table: database, type, comment, column and partition-key counts, throwaway flag."""
    tables = tables_of(meta, kept_only=False)
    pkeys = meta.partition_keys.groupBy("tbl_id").agg(F.count(F.lit(1)).alias("partition_key_count"))
    rows = (
        tables.join(table_comments(meta), "tbl_id", "left")
        .join(_storage(meta), "sd_id", "left")
        .join(columns_per_cd(meta).select("cd_id", "column_count"), "cd_id", "left")
        .join(pkeys, "tbl_id", "left")
    )
    return rows.select(
        "database_name",
        F.col("tbl_name").alias("table_name"),
        "tbl_type",
        "table_comment",
        F.coalesce("column_count", F.lit(0)).cast("bigint").alias("column_count"),
        F.coalesce("partition_key_count", F.lit(0)).cast("bigint").alias("partition_key_count"),
        F.coalesce(throwaway(F.col("tbl_name")), F.lit(False)).alias("throwaway"),
    )


def database_summary(meta: Metastore) -> DataFrame:
    """Per database: kept and throwaway tables, kept tables' columns and how many lack a comment."""
    per_cd = columns_per_cd(meta)
    tables = (
        meta.tbls.select("db_id", "sd_id", F.coalesce(throwaway(F.col("tbl_name")), F.lit(False)).alias("throwaway"))
        .join(_storage(meta), "sd_id", "left")
        .join(per_cd, "cd_id", "left")
    )
    kept = ~F.col("throwaway")
    per_db = tables.groupBy("db_id").agg(
        F.count_if(kept).alias("table_count"),
        F.count_if(F.col("throwaway")).alias("throwaway_count"),
        F.sum(F.when(kept, F.coalesce("column_count", F.lit(0)))).alias("column_count"),
        F.sum(F.when(kept, F.coalesce("uncommented_count", F.lit(0)))).alias("uncommented_count"),
    )
    out = meta.dbs.select("db_id", F.col("name").alias("database_name")).join(per_db, "db_id", "left")
    return out.select(
        "database_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("table_count", "throwaway_count", "column_count", "uncommented_count")
        ],
    )


def column_comment_gaps(meta: Metastore) -> DataFrame:
    """Columns of kept tables whose comment is NULL, empty or only white space."""
    rows = tables_of(meta).join(_storage(meta), "sd_id").join(_columns(meta), "cd_id")
    return rows.where(is_blank(F.col("column_comment"))).select(
        "database_name", F.col("tbl_name").alias("table_name"), "column_name", "integer_idx"
    )


def comment_coverage_by_owner(meta: Metastore) -> DataFrame:
    """Per table owner: kept tables and their columns, with and without a usable comment.

    Columns: ``owner, table_count, commented_tables, column_count,
    commented_columns``. A table's comment is its ``comment`` parameter; a
    comment is usable when it is not NULL, empty or only white space. Tables
    without an owner form one group. Column counts are aggregated per
    ``cd_id`` before the join, so no join multiplies rows.
    """
    per_cd = columns_per_cd(meta)
    tables = (
        tables_of(meta)
        .join(table_comments(meta), "tbl_id", "left")
        .join(_storage(meta), "sd_id", "left")
        .join(per_cd, "cd_id", "left")
    )
    columns = F.coalesce(F.col("column_count"), F.lit(0))
    uncommented = F.coalesce(F.col("uncommented_count"), F.lit(0))
    return tables.groupBy("owner").agg(
        F.count(F.lit(1)).alias("table_count"),
        F.count_if(~is_blank(F.col("table_comment"))).alias("commented_tables"),
        F.sum(columns).cast("bigint").alias("column_count"),
        F.sum(columns - uncommented).cast("bigint").alias("commented_columns"),
    )


def metastore_orphans(meta: Metastore) -> DataFrame:
    """References that lead nowhere, as ``(kind, id)`` findings.

    * ``table_without_db``: a table whose ``db_id`` is NULL or unknown;
    * ``table_without_sd``: a table whose ``sd_id`` is NULL or unknown;
    * ``sd_without_columns``: a table's storage descriptor whose ``cd_id`` is
      NULL or has no columns;
    * ``params_without_table`` / ``pkeys_without_table``: parameters or
      partition keys of an unknown table.
    """
    tbls = meta.tbls
    finding = lambda df, kind, key: df.select(F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("id"))
    without_db = tbls.join(meta.dbs.select("db_id"), "db_id", "left_anti")
    without_sd = tbls.join(meta.sds.select("sd_id"), "sd_id", "left_anti")
    used_sds = meta.sds.join(tbls.select("sd_id"), "sd_id", "left_semi")
    with_columns = meta.columns_v2.select("cd_id").distinct()
    sd_no_cols = used_sds.join(with_columns, "cd_id", "left_anti")
    known = tbls.select("tbl_id")
    params = meta.table_params.select("tbl_id").distinct().join(known, "tbl_id", "left_anti")
    pkeys = meta.partition_keys.select("tbl_id").distinct().join(known, "tbl_id", "left_anti")
    return union_all(
        [
            finding(without_db, "table_without_db", "tbl_id"),
            finding(without_sd, "table_without_sd", "tbl_id"),
            finding(sd_no_cols, "sd_without_columns", "sd_id"),
            finding(params, "params_without_table", "tbl_id"),
            finding(pkeys, "pkeys_without_table", "tbl_id"),
        ]
    )


def snapshot_metastore(
    spark: SparkSession,
    url: str,
    target: str,
    properties: Mapping[str, str] | None = None,
    tables: Sequence[str] = METASTORE_TABLES,
    keys: Mapping[str, str] = METASTORE_KEYS,
    num_partitions: int = 8,
    quote: str = '"',
) -> dict[str, int]:
    """Copy metastore tables over JDBC into ``<target>/<table>`` Parquet folders.

    Each table is read in ``num_partitions`` key ranges on its key column and
    written in one job, replacing an earlier snapshot; the tables are copied
    concurrently. The copy's row count is checked against ``COUNT(*)`` in the
    database; a mismatch raises. Returns the row count of each copy.
    ``quote`` quotes column names in the bounds query (a backtick for MySQL).
    """
    props = dict(properties or {})

    def copy(name: str) -> int:
        key = keys[name]
        df = read_jdbc(spark, url, name, props, partition_column=key, num_partitions=num_partitions, quote=quote)
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        copied = spark.read.parquet(path).count()
        source_rows = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties=props).collect()[0][0]
        if int(copied) != int(source_rows):
            raise RuntimeError(f"snapshot of {name}: copied {copied} rows, source has {source_rows}")
        return int(copied)

    # The tables are independent, so their copy jobs are submitted together.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        results = dict(zip(tables, pool.map(copy, tables)))
    return results


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

DATA_DICTIONARY_SQL = r"""
WITH comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
)
SELECT d.name AS database_name, t.tbl_name AS table_name, cm.table_comment, c.column_name, c.comment AS column_comment, c.integer_idx
FROM tbls t JOIN dbs d ON t.db_id = d.db_id LEFT JOIN comments cm ON cm.tbl_id = t.tbl_id
JOIN sds s ON s.sd_id = t.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
WHERE d.name = 'dw_core' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
"""

DATA_DICTIONARY_ALL_SQL = r"""
WITH comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
)
SELECT d.name AS database_name, t.tbl_name AS table_name, cm.table_comment, c.column_name, c.comment AS column_comment, c.integer_idx
FROM tbls t JOIN dbs d ON t.db_id = d.db_id LEFT JOIN comments cm ON cm.tbl_id = t.tbl_id
JOIN sds s ON s.sd_id = t.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
WHERE t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
"""

DESCRIBE_ALL_TABLES_SQL = r"""
WITH t AS (SELECT t.*, d.name AS database_name FROM tbls t JOIN dbs d ON t.db_id = d.db_id),
dc AS (SELECT t.tbl_id, c.* FROM t JOIN sds s ON s.sd_id = t.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id),
n AS (SELECT tbl_id, count(*) AS n FROM dc GROUP BY tbl_id)
SELECT t.database_name, t.tbl_name AS table_name, dc.column_name, dc.type_name AS data_type, dc.integer_idx::INT AS position, false AS is_partition
FROM t JOIN dc ON dc.tbl_id = t.tbl_id
UNION ALL
SELECT t.database_name, t.tbl_name, p.pkey_name, p.pkey_type, (coalesce(n.n, 0) + p.integer_idx)::INT, true
FROM t JOIN partition_keys p ON p.tbl_id = t.tbl_id LEFT JOIN n ON n.tbl_id = t.tbl_id
"""

TABLE_CATALOG_SUMMARY_SQL = r"""
WITH comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
),
cc AS (SELECT cd_id, count(*) AS n FROM columns_v2 GROUP BY cd_id),
pk AS (SELECT tbl_id, count(*) AS n FROM partition_keys GROUP BY tbl_id)
SELECT d.name AS database_name, t.tbl_name AS table_name, t.tbl_type, cm.table_comment,
  coalesce(cc.n, 0)::BIGINT AS column_count, coalesce(pk.n, 0)::BIGINT AS partition_key_count,
  coalesce(t.tbl_name LIKE 'select_sql_temp_table%' OR t.tbl_name LIKE 'temp_%', false) AS throwaway
FROM tbls t JOIN dbs d ON t.db_id = d.db_id LEFT JOIN comments cm ON cm.tbl_id = t.tbl_id
LEFT JOIN sds s ON s.sd_id = t.sd_id LEFT JOIN cc ON cc.cd_id = s.cd_id LEFT JOIN pk ON pk.tbl_id = t.tbl_id
"""

DATABASE_SUMMARY_SQL = r"""
WITH t AS (
  SELECT t.*, coalesce(t.tbl_name LIKE 'select_sql_temp_table%' OR t.tbl_name LIKE 'temp_%', false) AS throwaway FROM tbls t),
cc AS (SELECT cd_id, count(*) AS n,
  count(*) FILTER (WHERE comment IS NULL OR regexp_full_match(comment, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blank
  FROM columns_v2 GROUP BY cd_id),
agg AS (SELECT t.db_id, count(*) FILTER (WHERE NOT throwaway) AS table_count, count(*) FILTER (WHERE throwaway) AS throwaway_count,
  sum(CASE WHEN NOT throwaway THEN coalesce(cc.n, 0) END) AS column_count, sum(CASE WHEN NOT throwaway THEN coalesce(cc.blank, 0) END) AS uncommented_count
  FROM t LEFT JOIN sds s ON s.sd_id = t.sd_id LEFT JOIN cc ON cc.cd_id = s.cd_id GROUP BY t.db_id)
SELECT d.name AS database_name, coalesce(table_count, 0)::BIGINT AS table_count, coalesce(throwaway_count, 0)::BIGINT AS throwaway_count,
  coalesce(column_count, 0)::BIGINT AS column_count, coalesce(uncommented_count, 0)::BIGINT AS uncommented_count
FROM dbs d LEFT JOIN agg ON agg.db_id = d.db_id
"""

COLUMN_COMMENT_GAPS_SQL = r"""
SELECT d.name AS database_name, t.tbl_name AS table_name, c.column_name, c.integer_idx
FROM tbls t JOIN dbs d ON t.db_id = d.db_id JOIN sds s ON s.sd_id = t.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
WHERE t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
  AND (c.comment IS NULL OR regexp_full_match(c.comment, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*'))
"""

COMMENT_COVERAGE_BY_OWNER_SQL = r"""
WITH comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
), cc AS (
  SELECT cd_id, count(*) AS n,
    count(*) FILTER (WHERE comment IS NULL OR regexp_full_match(comment, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*')) AS blank
  FROM columns_v2 GROUP BY cd_id
)
SELECT t.owner, count(*)::BIGINT AS table_count,
  count(*) FILTER (WHERE cm.table_comment IS NOT NULL
    AND NOT regexp_full_match(cm.table_comment, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*'))::BIGINT AS commented_tables,
  sum(coalesce(cc.n, 0))::BIGINT AS column_count, sum(coalesce(cc.n, 0) - coalesce(cc.blank, 0))::BIGINT AS commented_columns
FROM tbls t JOIN dbs d ON t.db_id = d.db_id LEFT JOIN comments cm ON cm.tbl_id = t.tbl_id
LEFT JOIN sds s ON s.sd_id = t.sd_id LEFT JOIN cc ON cc.cd_id = s.cd_id
WHERE t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
GROUP BY t.owner
"""

METASTORE_ORPHANS_SQL = r"""
SELECT 'table_without_db' AS kind, tbl_id::BIGINT AS id FROM tbls WHERE db_id IS NULL OR db_id NOT IN (SELECT db_id FROM dbs)
UNION ALL SELECT 'table_without_sd', tbl_id FROM tbls WHERE sd_id IS NULL OR sd_id NOT IN (SELECT sd_id FROM sds)
UNION ALL SELECT 'sd_without_columns', sd_id FROM sds WHERE sd_id IN (SELECT sd_id FROM tbls WHERE sd_id IS NOT NULL)
  AND (cd_id IS NULL OR cd_id NOT IN (SELECT cd_id FROM columns_v2))
UNION ALL SELECT DISTINCT 'params_without_table', tbl_id FROM table_params WHERE tbl_id NOT IN (SELECT tbl_id FROM tbls)
UNION ALL SELECT DISTINCT 'pkeys_without_table', tbl_id FROM partition_keys WHERE tbl_id NOT IN (SELECT tbl_id FROM tbls)
"""
