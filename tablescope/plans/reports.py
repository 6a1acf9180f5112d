"""Fill-rate ("saturation") reports.

For every column of every kept table of a database the reports give the row
count, the NULL or non-NULL count and a fill percentage, joined to the
metastore's table and column comments.

Plan shape, whatever the number of tables:

1. the data dictionary of the database (metastore joins, no data scanned);
2. one wide aggregate per kept table (``count(1)`` and ``count(c)`` for every
   column), unioned - each table is scanned exactly once;
3. the per-column counts are joined to the dictionary on table name and
   upper-cased column name;
4. the report is clustered by table and sorted by position, then written in one
   job.

Only table names and schemas reach the driver. Columns registered in the
metastore but absent from the data, and data columns that are not registered
(for example a partition column), are left out; :func:`schema_drift_check`
lists them.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.percent import raw_percent, rounded_percent
from tablescope.operators.profile import column_counts, profile
from tablescope.operators.relational import cluster_sort, col, number_rows, union_all
from tablescope.plans.metastore import Metastore, data_dictionary, tables_of
from tablescope.sources.catalog import save_table
from tablescope.sources.tables import MissingTableError

# Report tables written by the database jobs.
FILL_RATE_TABLE = "result_hive_meta_info"
NULL_REPORT_TABLE = "result_table_information"

_REPORT_KEYS = ["database_name", "table_name", "table_comment", "column_name", "column_comment"]

_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("database_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_comment", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("column_comment", T.StringType()),
        T.StructField("field_sort", T.LongType()),
        T.StructField("total_num", T.LongType()),
        T.StructField("unempty_num", T.LongType()),
    ]
)


def kept_table_names(meta: Metastore, database: str) -> list[str]:
    """Names of the kept tables of ``database`` (a small metadata list)."""
    rows = tables_of(meta, database).select("tbl_name").distinct().collect()
    return sorted(r[0] for r in rows)


def registered_counts(
    meta: Metastore,
    source,
    database: str,
    tables: Sequence[str] | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Row and non-NULL counts of every registered column present in the data.

    ``source`` maps a table name to its data (``sources.tables``); a kept
    table without data raises ``MissingTableError``, or with ``skip_missing`` is
    left out. ``tables`` limits the report to some of the kept tables; one that
    isn't kept raises ``ValueError``. Columns match ignoring case; names and
    comments come from the metastore.
    """
    spark = meta.tbls.sparkSession
    names = kept_table_names(meta, database)
    if tables is not None:
        unknown = sorted(set(tables) - set(names))
        if unknown:
            raise ValueError(f"not among the kept tables of {database}: {', '.join(unknown)}")
        names = sorted(set(tables))
    held = {}
    for name in names:
        try:
            held[name] = source.load(name)
        except MissingTableError:
            if not skip_missing:
                raise
    if not held:
        return spark.createDataFrame([], _COUNTS_SCHEMA)
    dictionary = data_dictionary(meta, database, ordered=False)
    if tables is not None:
        dictionary = dictionary.where(F.col("table_name").isin(list(names)))
    counts = union_all([column_counts(df).withColumn("table_name", F.lit(name)) for name, df in held.items()])
    d, p = dictionary.alias("d"), counts.alias("p")
    joined = d.join(
        p,
        (F.col("d.table_name") == F.col("p.table_name"))
        & (F.upper(F.col("d.column_name")) == F.upper(F.col("p.column_name"))),
    )
    return joined.select(
        *[F.col(f"d.{k}").alias(k) for k in _REPORT_KEYS],
        F.col("d.integer_idx").cast("bigint").alias("field_sort"),
        F.col("p.total_num").cast("bigint").alias("total_num"),
        F.col("p.unempty_num").cast("bigint").alias("unempty_num"),
    )


def fill_rate_rows(meta: Metastore, source, database: str) -> DataFrame:
    """The fill-rate report: non-NULL counts and raw saturation.

    Columns: ``database_name, table_name, table_comment, column_name,
    column_comment, field_sort, total_num, unempty_num, saturation``.
    """
    rows = registered_counts(meta, source, database)
    return rows.withColumn("saturation", raw_percent("unempty_num", "total_num"))


def null_report_rows(meta: Metastore, source, database: str, field_order: str = "position") -> DataFrame:
    """The null report: NULL counts and rounded saturation.

    ``field_order='position'`` keeps the metastore position as ``field_sort``;
    ``'name'`` numbers each table's reported columns alphabetically from 1.
    """
    rows = registered_counts(meta, source, database)
    if field_order == "name":
        rows = number_rows(rows.drop("field_sort"), ["table_name"], [F.col("column_name")], "field_sort")
        rows = rows.withColumn("field_sort", F.col("field_sort").cast("bigint"))
    elif field_order != "position":
        raise ValueError(f"unknown field order: {field_order!r}")
    return rows.select(
        *_REPORT_KEYS,
        "field_sort",
        "total_num",
        (F.col("total_num") - F.col("unempty_num")).alias("empty_num"),
        rounded_percent("unempty_num", "total_num").alias("saturation"),
    )


def table_report_rows(meta: Metastore, source, database: str, table: str) -> DataFrame:
    """Fill-rate rows of one table with upper-cased table and column names."""
    rows = registered_counts(meta, source, database, tables=[table])
    return rows.select(
        "database_name",
        F.upper("table_name").alias("table_name"),
        "table_comment",
        F.upper("column_name").alias("column_name"),
        "column_comment",
        "field_sort",
        "total_num",
        "unempty_num",
        raw_percent("unempty_num", "total_num").alias("saturation"),
    )


def write_report(
    rows: DataFrame, table: str, fmt: str = "parquet", location: str | None = None
) -> DataFrame:
    """Cluster rows by table, sort by position and replace ``table`` in one write."""
    clustered = cluster_sort(rows, ["table_name"], ["table_name", "field_sort"])
    save_table(clustered, table, fmt=fmt, mode="overwrite", location=location)
    return rows.sparkSession.table(table)


def table_row_counts(meta: Metastore, source, database: str) -> DataFrame:
    """``(table_name, total_num)`` for each kept table; one count per table."""
    spark = meta.tbls.sparkSession
    frames = [
        source.load(name).agg(F.count(F.lit(1)).alias("total_num")).select(
            F.lit(name).alias("table_name"), "total_num"
        )
        for name in kept_table_names(meta, database)
    ]
    if not frames:
        return spark.createDataFrame([], "table_name string, total_num bigint")
    return union_all(frames)


def row_count_drift(meta: Metastore, source, database: str) -> DataFrame:
    """Recorded ``numRows`` statistics against actual row counts of kept tables.

    Columns: ``table_name, recorded_rows, actual_rows, status``. ``recorded_rows``
    is the table's ``numRows`` parameter as a number (NULL when absent, not a
    number, or negative, which the metastore uses for "unknown"). ``status`` is
    ``unknown``, ``match`` or ``stale``. Each table is counted once.
    """
    recorded = (
        meta.table_params.where(F.col("param_key") == F.lit("numRows"))
        .groupBy("tbl_id")
        .agg(F.max(F.col("param_value").try_cast("bigint")).alias("recorded_rows"))
        .select("tbl_id", F.when(F.col("recorded_rows") >= 0, F.col("recorded_rows")).alias("recorded_rows"))
    )
    tables = tables_of(meta, database).join(recorded, "tbl_id", "left").select(
        F.col("tbl_name").alias("table_name"), "recorded_rows"
    )
    counts = table_row_counts(meta, source, database).withColumnRenamed("total_num", "actual_rows")
    joined = tables.join(counts, "table_name")
    status = (
        F.when(F.col("recorded_rows").isNull(), F.lit("unknown"))
        .when(F.col("recorded_rows") == F.col("actual_rows"), F.lit("match"))
        .otherwise(F.lit("stale"))
    )
    return joined.select("table_name", "recorded_rows", "actual_rows", status.alias("status"))


def sparse_columns(meta: Metastore, source, database: str, threshold: float = 0.5) -> DataFrame:
    """Report columns with rows but fewer than ``threshold`` of them filled."""
    rows = registered_counts(meta, source, database)
    share = Fraction(threshold).limit_denominator(10_000)
    below = F.col("unempty_num") * F.lit(share.denominator) < F.col("total_num") * F.lit(share.numerator)
    return rows.where((F.col("total_num") > 0) & below).select(
        "table_name", "column_name", "total_num", "unempty_num"
    )


def schema_drift_check(meta: Metastore, source, database: str) -> DataFrame:
    """Columns on one side only: registered but not in the data, or the reverse.

    Registered columns are the metastore columns plus partition keys; names
    compare ignoring case. ``side`` is ``metastore_only`` or ``data_only``.
    """
    spark = meta.tbls.sparkSession
    kept = tables_of(meta, database).select("tbl_id", "sd_id", F.col("tbl_name").alias("table_name"))
    registered = union_all(
        [
            kept.join(meta.sds.select("sd_id", "cd_id"), "sd_id")
            .join(meta.columns_v2.select("cd_id", "column_name"), "cd_id")
            .select("table_name", "column_name"),
            kept.join(meta.partition_keys.select("tbl_id", F.col("pkey_name").alias("column_name")), "tbl_id").select(
                "table_name", "column_name"
            ),
        ]
    )
    names = kept_table_names(meta, database)
    data_rows = [(name, c) for name in names for c in source.load(name).columns]
    data = spark.createDataFrame(data_rows, "table_name string, column_name string")
    r, d = registered.alias("r"), data.alias("d")
    joined = r.join(
        d,
        (F.col("r.table_name") == F.col("d.table_name"))
        & (F.upper(F.col("r.column_name")) == F.upper(F.col("d.column_name"))),
        "full_outer",
    )
    return joined.where(F.col("r.table_name").isNull() | F.col("d.table_name").isNull()).select(
        F.coalesce(F.col("r.table_name"), F.col("d.table_name")).alias("table_name"),
        F.coalesce(F.col("r.column_name"), F.col("d.column_name")).alias("column_name"),
        F.when(F.col("d.table_name").isNull(), F.lit("metastore_only")).otherwise(F.lit("data_only")).alias("side"),
    )


def partition_fill_rate(meta: Metastore, source, database: str) -> DataFrame:
    """Fill rate of every column per partition of every partitioned kept table.

    Partition keys come from the metastore (in key order) and are matched to
    data columns ignoring case; keys absent from the data are skipped, and a
    table with none present is left out. Columns: ``table_name, partition``
    (``k=v/k=v``, NULL values written as ``__HIVE_DEFAULT_PARTITION__``),
    ``column_name, total_num, unempty_num, saturation`` (raw style). Each table
    is scanned once, counted per partition with map-side combining.
    """
    spark = meta.tbls.sparkSession
    kept = tables_of(meta, database).select("tbl_id", F.col("tbl_name").alias("table_name"))
    keys = (
        kept.join(meta.partition_keys.select("tbl_id", "pkey_name", "integer_idx"), "tbl_id")
        .select("table_name", "pkey_name", "integer_idx")
        .distinct()
        .collect()
    )
    by_table: dict[str, list[tuple[int, str]]] = {}
    for row in keys:
        by_table.setdefault(row.table_name, []).append((row.integer_idx, row.pkey_name))
    frames = []
    for table in sorted(by_table):
        df = source.load(table)
        lookup = {c.lower(): c for c in df.columns}
        present = [lookup[k.lower()] for _, k in sorted(by_table[table]) if k.lower() in lookup]
        if not present:
            continue
        spec = F.concat_ws(
            "/",
            *[
                F.concat(F.lit(f"{k}="), F.coalesce(col(k).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
                for k in present
            ],
        )
        counts = column_counts(df.withColumn("__partition", spec).drop(*present), group_by=["__partition"])
        frames.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.col("__partition").alias("partition"),
                "column_name",
                "total_num",
                "unempty_num",
            )
        )
    if not frames:
        return spark.createDataFrame(
            [], "table_name string, partition string, column_name string, total_num bigint, unempty_num bigint, saturation string"
        )
    rows = union_all(frames)
    return rows.withColumn("saturation", raw_percent("unempty_num", "total_num"))


def fill_rate_by_day(df: DataFrame, day_column: str = "pt") -> DataFrame:
    """Fill rate of every other column for each value of ``day_column``, in one scan."""
    counts = column_counts(df, group_by=[day_column])
    return counts.select(
        F.col(day_column),
        "column_name",
        "total_num",
        "unempty_num",
        raw_percent("unempty_num", "total_num").alias("saturation"),
    )


def column_profile(df: DataFrame, exclude: Sequence[str] = ("pt",)) -> DataFrame:
    """Profile one table: ``column_name, field_sort, total_num, empty_num,
    unempty_num, saturation`` (rounded), leaving out ``exclude`` columns."""
    return profile(df, exclude=exclude, style="rounded")


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

SCHEMA_DRIFT_CHECK_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.sd_id, t.tbl_name FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), registered AS (
  SELECT k.tbl_name AS table_name, c.column_name FROM kept k JOIN sds s ON s.sd_id = k.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
  UNION ALL
  SELECT k.tbl_name, p.pkey_name FROM kept k JOIN partition_keys p ON p.tbl_id = k.tbl_id
), data AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_schema = 'main' AND table_name IN (SELECT tbl_name FROM kept)
)
SELECT r.table_name, r.column_name, 'metastore_only' AS side FROM registered r
WHERE NOT EXISTS (SELECT 1 FROM data d WHERE d.table_name = r.table_name AND upper(d.column_name) = upper(r.column_name))
UNION ALL
SELECT d.table_name, d.column_name, 'data_only' FROM data d
WHERE NOT EXISTS (SELECT 1 FROM registered r WHERE r.table_name = d.table_name AND upper(r.column_name) = upper(d.column_name))
"""

PARTITION_FILL_RATE_SQL = r"""
WITH p AS (SELECT * FROM (UNPIVOT (SELECT pt, count(*) AS total_num, count(COLUMNS(* EXCLUDE (pt))) FROM member_profile GROUP BY pt)
  ON COLUMNS(* EXCLUDE (pt, total_num)) INTO NAME column_name VALUE unempty_num))
SELECT 'member_profile' AS table_name, 'pt=' || pt AS partition, column_name, total_num::BIGINT AS total_num,
  unempty_num::BIGINT AS unempty_num,
  CASE WHEN unempty_num = total_num THEN '100.00%' ELSE (unempty_num::DOUBLE / total_num * 100)::VARCHAR || '%' END AS saturation
FROM p
"""

ROW_COUNT_DRIFT_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.tbl_name FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), recorded AS (
  SELECT tbl_id, max(TRY_CAST(param_value AS BIGINT)) AS n FROM table_params WHERE param_key = 'numRows' GROUP BY tbl_id
), actual AS (
  SELECT 'member_profile' AS table_name, count(*) AS n FROM member_profile
  UNION ALL SELECT 'score_rows', count(*) FROM score_rows
  UNION ALL SELECT 'word_lines', count(*) FROM word_lines
  UNION ALL SELECT 'person_lines', count(*) FROM person_lines
  UNION ALL SELECT 'person_json', count(*) FROM person_json
  UNION ALL SELECT 'member_tags_wide', count(*) FROM member_tags_wide
)
SELECT k.tbl_name AS table_name, CASE WHEN r.n >= 0 THEN r.n END AS recorded_rows, a.n::BIGINT AS actual_rows,
  CASE WHEN r.n IS NULL OR r.n < 0 THEN 'unknown' WHEN r.n = a.n THEN 'match' ELSE 'stale' END AS status
FROM kept k LEFT JOIN recorded r ON r.tbl_id = k.tbl_id JOIN actual a ON a.table_name = k.tbl_name
"""

FILL_RATE_REPORT_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.sd_id, t.tbl_name, d.name AS database_name
  FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), prof AS (
  SELECT 'member_profile' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_profile) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'score_rows' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM score_rows) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'word_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM word_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_json' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_json) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'member_tags_wide' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_tags_wide) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
), comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
),
reg AS (
  SELECT k.database_name, k.tbl_name AS table_name, cm.table_comment, c.column_name, c.comment AS column_comment,
         c.integer_idx::BIGINT AS field_sort, p.total_num::BIGINT AS total_num, p.unempty_num::BIGINT AS unempty_num
  FROM kept k LEFT JOIN comments cm ON cm.tbl_id = k.tbl_id
  JOIN sds s ON s.sd_id = k.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
  JOIN prof p ON p.table_name = k.tbl_name AND upper(p.column_name) = upper(c.column_name)
)
SELECT database_name, table_name, table_comment, column_name, column_comment, field_sort, total_num, unempty_num,
       CASE WHEN unempty_num = total_num THEN '100.00%' ELSE (unempty_num::DOUBLE / total_num * 100)::VARCHAR || '%' END AS saturation FROM reg
"""

NULL_REPORT_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.sd_id, t.tbl_name, d.name AS database_name
  FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), prof AS (
  SELECT 'member_profile' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_profile) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'score_rows' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM score_rows) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'word_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM word_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_json' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_json) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'member_tags_wide' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_tags_wide) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
), comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
),
reg AS (
  SELECT k.database_name, k.tbl_name AS table_name, cm.table_comment, c.column_name, c.comment AS column_comment,
         c.integer_idx::BIGINT AS field_sort, p.total_num::BIGINT AS total_num, p.unempty_num::BIGINT AS unempty_num
  FROM kept k LEFT JOIN comments cm ON cm.tbl_id = k.tbl_id
  JOIN sds s ON s.sd_id = k.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
  JOIN prof p ON p.table_name = k.tbl_name AND upper(p.column_name) = upper(c.column_name)
)
SELECT database_name, table_name, table_comment, column_name, column_comment, field_sort, total_num,
       total_num - unempty_num AS empty_num, CASE WHEN total_num = 0 THEN '100.00%' ELSE (((unempty_num) * 20000 + total_num) // (2 * total_num) // 100)::VARCHAR || '.' || CASE WHEN (((unempty_num) * 20000 + total_num) // (2 * total_num) % 100) % 10 = 0 THEN ((((unempty_num) * 20000 + total_num) // (2 * total_num) % 100) // 10)::VARCHAR ELSE lpad((((unempty_num) * 20000 + total_num) // (2 * total_num) % 100)::VARCHAR, 2, '0') END || '%' END AS saturation FROM reg
"""

NULL_REPORT_ALPHA_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.sd_id, t.tbl_name, d.name AS database_name
  FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), prof AS (
  SELECT 'member_profile' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_profile) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'score_rows' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM score_rows) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'word_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM word_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_json' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_json) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'member_tags_wide' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_tags_wide) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
), comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
),
reg AS (
  SELECT k.database_name, k.tbl_name AS table_name, cm.table_comment, c.column_name, c.comment AS column_comment,
         c.integer_idx::BIGINT AS field_sort, p.total_num::BIGINT AS total_num, p.unempty_num::BIGINT AS unempty_num
  FROM kept k LEFT JOIN comments cm ON cm.tbl_id = k.tbl_id
  JOIN sds s ON s.sd_id = k.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
  JOIN prof p ON p.table_name = k.tbl_name AND upper(p.column_name) = upper(c.column_name)
)
SELECT database_name, table_name, table_comment, column_name, column_comment,
       row_number() OVER (PARTITION BY table_name ORDER BY column_name COLLATE "C")::BIGINT AS field_sort, total_num,
       total_num - unempty_num AS empty_num, CASE WHEN total_num = 0 THEN '100.00%' ELSE (((unempty_num) * 20000 + total_num) // (2 * total_num) // 100)::VARCHAR || '.' || CASE WHEN (((unempty_num) * 20000 + total_num) // (2 * total_num) % 100) % 10 = 0 THEN ((((unempty_num) * 20000 + total_num) // (2 * total_num) % 100) // 10)::VARCHAR ELSE lpad((((unempty_num) * 20000 + total_num) // (2 * total_num) % 100)::VARCHAR, 2, '0') END || '%' END AS saturation FROM reg
"""

TABLE_REPORT_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.sd_id, t.tbl_name, d.name AS database_name
  FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), prof AS (
  SELECT 'member_profile' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_profile) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'score_rows' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM score_rows) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'word_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM word_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_json' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_json) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'member_tags_wide' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_tags_wide) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
), comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
),
reg AS (
  SELECT k.database_name, k.tbl_name AS table_name, cm.table_comment, c.column_name, c.comment AS column_comment,
         c.integer_idx::BIGINT AS field_sort, p.total_num::BIGINT AS total_num, p.unempty_num::BIGINT AS unempty_num
  FROM kept k LEFT JOIN comments cm ON cm.tbl_id = k.tbl_id
  JOIN sds s ON s.sd_id = k.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
  JOIN prof p ON p.table_name = k.tbl_name AND upper(p.column_name) = upper(c.column_name)
)
SELECT database_name, upper(table_name) AS table_name, table_comment, upper(column_name) AS column_name, column_comment,
       field_sort, total_num, unempty_num, CASE WHEN unempty_num = total_num THEN '100.00%' ELSE (unempty_num::DOUBLE / total_num * 100)::VARCHAR || '%' END AS saturation FROM reg WHERE table_name = 'member_profile'
"""

SPARSE_COLUMNS_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.sd_id, t.tbl_name, d.name AS database_name
  FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), prof AS (
  SELECT 'member_profile' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_profile) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'score_rows' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM score_rows) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'word_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM word_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_json' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_json) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'member_tags_wide' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_tags_wide) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
), comments AS (
  SELECT tbl_id, max(param_value) AS table_comment FROM table_params WHERE param_key = 'comment' GROUP BY tbl_id
),
reg AS (
  SELECT k.database_name, k.tbl_name AS table_name, cm.table_comment, c.column_name, c.comment AS column_comment,
         c.integer_idx::BIGINT AS field_sort, p.total_num::BIGINT AS total_num, p.unempty_num::BIGINT AS unempty_num
  FROM kept k LEFT JOIN comments cm ON cm.tbl_id = k.tbl_id
  JOIN sds s ON s.sd_id = k.sd_id JOIN columns_v2 c ON c.cd_id = s.cd_id
  JOIN prof p ON p.table_name = k.tbl_name AND upper(p.column_name) = upper(c.column_name)
)
SELECT table_name, column_name, total_num, unempty_num FROM reg WHERE total_num > 0 AND 2 * unempty_num < total_num
"""

TABLE_ROW_COUNTS_SQL = r"""
WITH kept AS (
  SELECT t.tbl_id, t.sd_id, t.tbl_name, d.name AS database_name
  FROM tbls t JOIN dbs d ON t.db_id = d.db_id
  WHERE d.name = 'ods_member' AND t.tbl_name NOT LIKE 'select_sql_temp_table%' AND t.tbl_name NOT LIKE 'temp_%'
), prof AS (
  SELECT 'member_profile' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_profile) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'score_rows' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM score_rows) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'word_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM word_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_lines' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_lines) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'person_json' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM person_json) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
  UNION ALL
  SELECT 'member_tags_wide' AS table_name, column_name, __total AS total_num, unempty_num FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(*)) FROM member_tags_wide) ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num)
)
SELECT DISTINCT k.tbl_name AS table_name, p.total_num::BIGINT AS total_num FROM kept k JOIN prof p ON p.table_name = k.tbl_name
"""

COLUMN_PROFILE_SQL = r"""
WITH p AS (SELECT * FROM (UNPIVOT (SELECT count(*) AS __total, count(COLUMNS(* EXCLUDE (pt))) FROM member_profile)
  ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE unempty_num))
SELECT column_name, (SELECT ordinal_position - 1 FROM (SELECT column_name AS cn, row_number() OVER () AS ordinal_position FROM (DESCRIBE member_profile)) WHERE cn = p.column_name)::BIGINT AS field_sort,
  __total::BIGINT AS total_num, (__total - unempty_num)::BIGINT AS empty_num, unempty_num::BIGINT AS unempty_num,
  CASE WHEN __total = 0 THEN '100.00%' ELSE (((unempty_num) * 20000 + __total) // (2 * __total) // 100)::VARCHAR || '.' || CASE WHEN (((unempty_num) * 20000 + __total) // (2 * __total) % 100) % 10 = 0 THEN ((((unempty_num) * 20000 + __total) // (2 * __total) % 100) // 10)::VARCHAR ELSE lpad((((unempty_num) * 20000 + __total) // (2 * __total) % 100)::VARCHAR, 2, '0') END || '%' END AS saturation FROM p
"""

FILL_RATE_BY_DAY_SQL = r"""
WITH p AS (SELECT * FROM (UNPIVOT (SELECT pt, count(*) AS total_num, count(COLUMNS(* EXCLUDE (pt))) FROM member_profile GROUP BY pt)
  ON COLUMNS(* EXCLUDE (pt, total_num)) INTO NAME column_name VALUE unempty_num))
SELECT pt, column_name, total_num::BIGINT AS total_num, unempty_num::BIGINT AS unempty_num, CASE WHEN unempty_num = total_num THEN '100.00%' ELSE (unempty_num::DOUBLE / total_num * 100)::VARCHAR || '%' END AS saturation FROM p
"""
