"""Loading person records from delimited text and JSON lines.

Space-delimited lines (``name age [extra...]``) are validated with native
expressions (``functions.text.parse_name_age``). A load - all lines of one
source file - is accepted only when every line is valid: the rejected files
are found with one aggregation and removed with an anti-join, so no file's
lines are ever gathered into one task.

JSON lines are parsed with ``try_parse_json`` into a VARIANT, which keeps the
JSON type of each value: a name must be a JSON string, an age a JSON number
without a fractional part, a timestamp a string in one of two layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.percent import raw_percent
from tablescope.functions.strings import to_upper
from tablescope.functions.text import parse_name_age
from tablescope.operators.profile import column_counts
from tablescope.sources.files import read_text
from tablescope.sources.sinks import write_format


def validate_people_lines(lines: DataFrame, column: str = "value", keys=("file_name", "line_no")) -> DataFrame:
    """Every line with ``name, age`` for valid lines and an ``error`` for bad ones.

    ``error`` is ``missing_age`` (fewer than two fields) or ``bad_age`` (second
    field not an optionally signed 32-bit decimal integer); NULL when valid.
    """
    parsed = parse_name_age(F.col(column))
    return lines.select(*[F.col(k) for k in keys], parsed.alias("p")).select(
        *keys, "p.name", "p.age", "p.error"
    )


def parse_people(lines: DataFrame, column: str = "value", on_error: str = "fail") -> DataFrame:
    """Typed ``(name, age)`` rows from ``name age [extra...]`` lines.

    ``on_error='fail'`` makes the job fail on the first malformed line (the
    error names the problem and the line); ``'null'`` keeps such lines with
    NULL fields; ``'drop'`` leaves them out.
    """
    parsed = parse_name_age(F.col(column))
    rows = lines.select(F.col(column).alias("__line"), parsed.alias("p"))
    if on_error == "fail":
        checked = F.when(
            F.col("p.error").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed line ("), F.col("p.error"), F.lit("): "), F.col("__line"))),
        )
        return rows.select(F.coalesce(checked.cast("string"), F.col("p.name")).alias("name"), F.col("p.age").alias("age"))
    if on_error == "drop":
        rows = rows.where(F.col("p.error").isNull())
    elif on_error != "null":
        raise ValueError(f"unknown on_error: {on_error!r}")
    return rows.select(F.col("p.name").alias("name"), F.col("p.age").alias("age"))


def rejected_files(checked: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Distinct files holding at least one invalid line, with their first error."""
    return (
        checked.where(F.col("error").isNotNull())
        .groupBy(file_column)
        .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    )


def accepted_people(lines: DataFrame, column: str = "value", file_column: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: ``(name, age)`` rows of fully valid files, and the rejected files."""
    checked = validate_people_lines(lines, column, keys=(file_column, "line_no"))
    rejected = rejected_files(checked, file_column)
    rows = checked.join(rejected.select(file_column), file_column, "left_anti").select("name", "age")
    return rows, rejected


def ingest_people(
    lines: DataFrame,
    target: str,
    fmt: str = "parquet",
    quarantine: str | None = None,
    column: str = "value",
    file_column: str = "file_name",
    mode: str = "append",
) -> DataFrame:
    """Append the rows of fully valid files to ``target`` in one write job.

    One job commits all accepted loads together, so a load is never half
    written. Rejected files (``file_name, bad_lines, first_bad_line``) are
    written to ``quarantine`` when given and returned. ``mode='overwrite'``
    replaces the target instead of adding to it.
    """
    checked = validate_people_lines(lines, column, keys=(file_column, "line_no"))
    rejected = rejected_files(checked, file_column)
    if quarantine:
        # Written first and read back, so the lines are scanned once to find the
        # rejected files and once to load the accepted ones.
        write_format(rejected, quarantine, "parquet", mode="overwrite")
        rejected = lines.sparkSession.read.parquet(quarantine)
    rows = checked.join(rejected.select(file_column), file_column, "left_anti").select("name", "age")
    write_format(rows, target, fmt, mode=mode)
    return rejected


def read_people_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(value, file_name, line_no)``.

    ``file_name`` is the file's path, or where the folder is partitioned by ``file_name``
    the name given there. ``line_no`` is NULL because a text scan has no line index
    (validation does not need it).
    """
    lines = read_text(spark, path)
    name = F.col("file_name" if "file_name" in lines.columns else "_metadata.file_path")
    return lines.select("value", name.cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))


def ingest_people_files(
    spark: SparkSession, source: str, target: str, fmt: str = "parquet", quarantine: str | None = None
) -> DataFrame:
    """Load the space-delimited text files under ``source`` into ``target``.

    Each file is one load: it is appended whole when every line is valid and
    rejected otherwise. Returns the rejected files (by path).
    """
    return ingest_people(read_people_text(spark, source), target, fmt, quarantine)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_person_json(col: Column | str) -> Column:
    """Parse one JSON line into ``struct<ok, name, age, ts>``.

    ``ok`` is false for an empty line or anything but one complete JSON
    object. ``name`` is the ``"name"`` value when it is a JSON string, ``age``
    the ``"age"`` value when it is a number with no fractional part, and
    ``ts`` the ``"timestamp"`` value when it is a string laid out as
    ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ``, read as wall-clock
    time. Keys are case-sensitive; other keys are ignored.
    """
    text = F.col(col) if isinstance(col, str) else col
    # The line is parsed as the first element of an array whose second is the
    # line's own hash. Anything after the first object, even a closing bracket
    # that would end the parse early, leaves another value or none there.
    mark = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    v = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = (
        wrapped.isNotNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == mark, F.lit(False))
        & F.coalesce(_json_type(v).startswith("OBJECT"), F.lit(False))
        & text.rlike(r"^[ \t\r\n]*\{")
        & text.rlike(r"\}[ \t\r\n]*$")
    )
    name_v = F.try_variant_get(v, "$.name", "variant")
    name = F.when(_json_type(name_v) == "STRING", F.try_variant_get(v, "$.name", "string"))
    age_type = _json_type(F.try_variant_get(v, "$.age", "variant"))
    age_dec = F.try_variant_get(v, "$.age", "decimal(38,18)")
    age_dbl = F.try_variant_get(v, "$.age", "double")
    age = (
        F.when(age_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$.age", "bigint"))
        .when(age_type.startswith("DECIMAL") & (F.floor(age_dec) == age_dec), age_dec.try_cast("bigint"))
        .when(age_type.isin("DOUBLE", "FLOAT") & (F.floor(age_dbl) == age_dbl), age_dbl.try_cast("bigint"))
    )
    ts_v = F.try_variant_get(v, "$.timestamp", "variant")
    ts_text = F.when(_json_type(ts_v) == "STRING", F.try_variant_get(v, "$.timestamp", "string"))
    spaced = ts_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    iso = ts_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    wall_clock = F.when(spaced, ts_text).when(iso, F.regexp_replace(F.substring(ts_text, 1, 19), "T", " "))
    ts = wall_clock.try_cast("timestamp_ntz")
    return F.struct(
        is_object.alias("ok"),
        F.when(is_object, name).alias("name"),
        F.when(is_object, age).alias("age"),
        F.when(is_object, ts).alias("ts"),
    )


def read_people_json(lines: DataFrame, column: str = "value", keys=("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from JSON lines.

    ``rows``: ``keys..., name, age, ts`` for lines that are one JSON object;
    ``quarantine``: ``keys..., value`` for the others.
    """
    parsed = lines.select(*[F.col(k) for k in keys], F.col(column).alias("value"), parse_person_json(F.col(column)).alias("p"))
    rows = parsed.where(F.col("p.ok")).select(*keys, "p.name", "p.age", "p.ts")
    quarantine = parsed.where(~F.col("p.ok")).select(*keys, "value")
    return rows, quarantine


def json_names_upper(lines: DataFrame, column: str = "value", keys=("file_name", "line_no")) -> DataFrame:
    """Upper-cased ``"name"`` of each JSON object line (``''`` when missing or not a string)."""
    rows, _ = read_people_json(lines, column, keys)
    return rows.select(*keys, to_upper(F.col("name")).alias("name_upper"))


def profile_json_people(lines: DataFrame, column: str = "value") -> DataFrame:
    """Fill rate of ``name``, ``age`` and ``ts`` over the parsed JSON person rows."""
    rows, _ = read_people_json(lines, column)
    counts = column_counts(rows.select("name", "age", "ts"))
    return counts.select(
        F.col("column_name").alias("field_name"),
        "total_num",
        "unempty_num",
        raw_percent("unempty_num", "total_num").alias("saturation"),
    )


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.

VALIDATE_PEOPLE_LINES_SQL = r"""
WITH checked AS (
  SELECT file_name, line_no, value,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM person_lines
), typed AS (
  SELECT file_name, line_no, f,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age
  FROM checked
), classified AS (
  SELECT file_name, line_no,
    CASE WHEN len(f) < 2 THEN 'missing_age' WHEN age IS NULL THEN 'bad_age' END AS error,
    f[1] AS name, age
  FROM typed
)
SELECT file_name, line_no, CASE WHEN error IS NULL THEN name END AS name, CASE WHEN error IS NULL THEN age END AS age, error FROM classified
"""

INGEST_PEOPLE_SQL = r"""
WITH checked AS (
  SELECT file_name, line_no, value,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM person_lines
), typed AS (
  SELECT file_name, line_no, f,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age
  FROM checked
), classified AS (
  SELECT file_name, line_no,
    CASE WHEN len(f) < 2 THEN 'missing_age' WHEN age IS NULL THEN 'bad_age' END AS error,
    f[1] AS name, age
  FROM typed
)
SELECT name, age FROM classified WHERE file_name NOT IN (SELECT file_name FROM classified WHERE error IS NOT NULL)
"""

PEOPLE_NAME_FREQUENCY_SQL = r"""
WITH checked AS (
  SELECT file_name, line_no, value,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM person_lines
), typed AS (
  SELECT file_name, line_no, f,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age
  FROM checked
), classified AS (
  SELECT file_name, line_no,
    CASE WHEN len(f) < 2 THEN 'missing_age' WHEN age IS NULL THEN 'bad_age' END AS error,
    f[1] AS name, age
  FROM typed
)
SELECT name AS value, count(*)::BIGINT AS count FROM classified WHERE file_name NOT IN (SELECT file_name FROM classified WHERE error IS NOT NULL) GROUP BY name
"""


READ_PEOPLE_JSON_SQL = r"""
WITH j AS (
  SELECT file_name, line_no, value FROM person_json
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), f AS (
  SELECT file_name, line_no,
    json_type(value, '$.name') AS name_type, json_extract_string(value, '$.name') AS name_text,
    json_type(value, '$.age') AS age_type, json_extract_string(value, '$.age') AS age_text,
    json_type(value, '$.timestamp') AS ts_type, json_extract_string(value, '$.timestamp') AS ts_text
  FROM j
)
SELECT file_name, line_no,
  CASE WHEN name_type = 'VARCHAR' THEN name_text END AS name,
  CASE WHEN age_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(age_text AS BIGINT)
       WHEN age_type = 'DOUBLE' AND floor(TRY_CAST(age_text AS DOUBLE)) = TRY_CAST(age_text AS DOUBLE)
         THEN TRY_CAST(TRY_CAST(age_text AS DOUBLE) AS BIGINT) END AS age,
  CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(ts_text AS TIMESTAMP)
       WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN TRY_CAST(replace(substr(ts_text, 1, 19), 'T', ' ') AS TIMESTAMP) END AS ts
FROM f
"""

JSON_NAMES_UPPER_SQL = (
    "SELECT file_name, line_no, upper(replace(coalesce(name, ''), 'ß', 'SS')) AS name_upper FROM ("
    + READ_PEOPLE_JSON_SQL
    + ")"
)

PROFILE_JSON_PEOPLE_SQL = (
    "SELECT field_name, total_num, unempty_num, "
    + "CASE WHEN unempty_num = total_num THEN '100.00%' ELSE (unempty_num::DOUBLE / total_num * 100)::VARCHAR || '%' END AS saturation FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS field_name, count(*)::BIGINT AS total_num, count({c})::BIGINT AS unempty_num FROM ("
        + READ_PEOPLE_JSON_SQL
        + ")"
        for c in ("name", "age", "ts")
    )
    + ")"
)
