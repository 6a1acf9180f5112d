"""What the columns of many tables hold: joinable columns, number ranges, joint gaps.

Every job here takes tables by name and treats all their columns alike: rows are
turned into (column, value) pairs, which are combined within each partition before
they are exchanged. No column is gathered, sorted or compared with another on its own, so
the number of scans doesn't grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.relational import sql_name, sql_string, union_all

#: Columns that share one number of a set of columns, one bit each.
WORD_BITS = 63
#: Longer texts are compared by their SHA-256 checksum.
LONG_TEXT = 64
#: Ranges that an interval is cut into when a quantile is searched there.
RANGES = 4096


class TableColumn(NamedTuple):
    table: str
    column: str
    type: str


def columns_of_type(tables: Mapping[str, DataFrame], types: Iterable[str]) -> list[TableColumn]:
    """All columns of ``tables`` whose type is among ``types``, in order."""
    wanted = set(types)
    return [TableColumn(name, c, kind) for name, df in tables.items() for c, kind in df.dtypes if kind in wanted]


def _column_values(tables: Mapping[str, DataFrame], columns: Sequence[TableColumn], values: Mapping[str, str]) -> DataFrame:
    """``column_no`` and ``value`` for every row and column; ``values`` gives each type's SQL, with ``{}`` for the column."""
    frames = []
    for name, df in tables.items():
        own = [(k, c) for k, c in enumerate(columns) if c.table == name]
        if own:
            pairs = ", ".join(f"{k}, {values[c.type].format(sql_name(c.column))}" for k, c in own)
            frames.append(df.selectExpr(f"stack({len(own)}, {pairs}) AS (column_no, value)"))
    return union_all(frames)


def _names(spark: SparkSession, columns: Sequence[TableColumn]) -> DataFrame:
    """One row per column: its number, table and name."""
    return spark.createDataFrame([(k, c.table, c.column) for k, c in enumerate(columns)], "column_no int, table_name string, column_name string")


# --- joinable columns -------------------------------------------------------------


def join_candidates(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns of different tables where the second holds every value of the first.

    Text compares exactly with text, ``int`` and ``bigint`` by number; nulls count for nothing, and
    columns without a value take no part. Columns: ``table_name, column_name, ref_table,
    ref_column, distinct_num, ref_distinct_num``.

    Values are grouped once, each with the set of columns that hold it, as bits. The columns that
    hold all values of one column are those in every such set that it belongs to: the sets'
    bitwise "and". No two columns are joined with each other.
    """
    columns = columns_of_type(tables, ("string", "int", "bigint"))
    schema = "table_name string, column_name string, ref_table string, ref_column string, distinct_num bigint, ref_distinct_num bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    # A letter in front keeps texts, checksums of long texts and numbers apart.
    text = f"CASE WHEN length({{0}}) > {LONG_TEXT} THEN concat('h', sha2({{0}}, 256)) ELSE concat('s', {{0}}) END"
    number = "concat('n', CAST({0} AS STRING))"
    values = _column_values(tables, columns, {"string": text, "int": number, "bigint": number}).where("value IS NOT NULL")
    words = range(-(-len(columns) // WORD_BITS))
    bits = [f"IF(column_no DIV {WORD_BITS} = {w}, shiftleft(1L, column_no % {WORD_BITS}), 0L) AS w{w}" for w in words]
    holders = values.selectExpr("value", *bits).groupBy("value").agg(*(F.bit_or(f"w{w}").alias(f"w{w}") for w in words))
    sets = holders.groupBy(*(f"w{w}" for w in words)).agg(F.count(F.lit(1)).alias("n"))

    def members(name: str) -> Column:
        """The numbers of the columns in a set."""
        held = " ".join(f"WHEN {w} THEN w{w}" for w in words)
        return F.expr(f"explode(filter(sequence(0, {len(columns) - 1}), c -> shiftright(CASE c DIV {WORD_BITS} {held} END, c % {WORD_BITS}) & 1 = 1)) AS {name}")

    common = sets.select("*", members("column_no")).groupBy("column_no").agg(
        F.sum("n").alias("distinct_num"), *(F.bit_and(f"w{w}").alias(f"w{w}") for w in words)
    )
    names = _names(spark, columns)
    pairs = common.select("column_no", "distinct_num", members("ref_no")).join(names, "column_no")
    refs = common.select(F.col("column_no").alias("ref_no"), F.col("distinct_num").alias("ref_distinct_num")).join(
        names.toDF("ref_no", "ref_table", "ref_column"), "ref_no"
    )
    return pairs.join(refs, "ref_no").where("table_name <> ref_table").select(
        "table_name", "column_name", "ref_table", "ref_column", "distinct_num", "ref_distinct_num"
    )


# --- number ranges ----------------------------------------------------------------


def numeric_column_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extremes, mean and exact quartiles of every ``int``, ``bigint`` and ``double`` column.

    Columns: ``table_name, column_name, value_num, odd_num, min_value, q1, median, q3,
    max_value, mean_value``. ``odd_num`` counts NaN and infinite values, which take no part in
    the rest. A quantile is the smallest value that has at least its share of all values at or
    below it; nothing is interpolated.

    Quantiles are found by counting: the interval from the least to the greatest value is cut
    into ranges, the range where the wanted rank falls is cut again, and so on until it
    holds a single value. Each step is one aggregation for all columns together; only the ends of
    the three intervals of each column reach the driver.
    """
    columns = columns_of_type(tables, ("int", "bigint", "double"))
    schema = (
        "table_name string, column_name string, value_num bigint, odd_num bigint, min_value double, q1 double, "
        "median double, q3 double, max_value double, mean_value double"
    )
    if not columns:
        return spark.createDataFrame([], schema)
    # Adding zero turns -0.0 into 0.0.
    as_double = "CAST({} AS DOUBLE) + 0.0D"
    values = _column_values(tables, columns, dict.fromkeys(("int", "bigint", "double"), as_double)).where("value IS NOT NULL")
    usual = "value BETWEEN -1.7976931348623157E308D AND 1.7976931348623157E308D"
    totals = {
        row.column_no: row
        for row in values.groupBy("column_no").agg(
            F.expr(f"count_if({usual})").alias("value_num"),
            F.expr(f"count_if(NOT ({usual}))").alias("odd_num"),
            *(F.expr(f"{f}(CASE WHEN {usual} THEN value END)").alias(name) for f, name in (("min", "low"), ("max", "high"), ("avg", "mean"))),
        ).collect()
    }
    # (column, quarter) -> [least, greatest value of the interval, rank of the quantile among its values]
    open_ = {(k, q): [t.low, t.high, -(-q * t.value_num // 4)] for k, t in totals.items() if t.value_num for q in (1, 2, 3)}
    found: dict[tuple[int, int], float] = {}
    while True:
        found |= {key: low for key, (low, high, _) in open_.items() if low == high}
        open_ = {key: v for key, v in open_.items() if key not in found}
        if not open_:
            break
        open_ = _narrowed(spark, values.where(usual), open_)
    rows = []
    for k, c in enumerate(columns):
        t = totals.get(k)
        quartiles = [found.get((k, q)) for q in (1, 2, 3)]
        rows.append((c.table, c.column, t.value_num if t else 0, t.odd_num if t else 0, t and t.low, *quartiles, t and t.high, t and t.mean))
    return spark.createDataFrame(rows, schema)


def _narrowed(spark: SparkSession, values: DataFrame, intervals: Mapping[tuple[int, int], Sequence]) -> dict[tuple[int, int], list]:
    """Each interval cut down to the range that holds the wanted rank."""
    asked = spark.createDataFrame([(*key, *v) for key, v in intervals.items()], "column_no int, quarter int, low double, high double, rank bigint")
    # Three rows a column at most, so every task can have them. Halves keep the width of any interval finite.
    inside = values.join(F.broadcast(asked), "column_no").where("value BETWEEN low AND high")
    place = F.expr(f"CAST(floor((value / 2 - low / 2) / (high / 2 - low / 2) * {RANGES}) AS INT)")
    ranges = inside.groupBy("column_no", "quarter", "rank", place.alias("place")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    before = F.expr("sum(n) OVER (PARTITION BY column_no, quarter ORDER BY place) - n")
    hit = ranges.withColumn("before", before).where("before < rank AND rank <= before + n")
    return {(r.column_no, r.quarter): [r.low, r.high, r["rank"] - r.before] for r in hit.collect()}


# --- joint gaps -------------------------------------------------------------------


def missing_patterns(df: DataFrame) -> DataFrame:
    """How many rows of ``df`` lack exactly the same columns.

    Columns: ``missing_columns`` (names in table order, joined by commas; empty for rows that
    lack nothing), ``missing_num`` and ``row_count``. Missing means null. Rows are
    grouped by one bit per column, and only the groups' bits are turned into names.
    """
    words = [df.columns[k : k + WORD_BITS] for k in range(0, len(df.columns), WORD_BITS)]
    bits = [" + ".join(f"IF({sql_name(c)} IS NULL, {1 << k}L, 0L)" for k, c in enumerate(word)) + f" AS w{w}" for w, word in enumerate(words)]
    groups = df.selectExpr(*bits).groupBy(*(f"w{w}" for w in range(len(words)))).agg(F.count(F.lit(1)).alias("row_count"))
    names = ", ".join(f"IF(w{w} & {1 << k}L <> 0, {sql_string(c)}, NULL)" for w, word in enumerate(words) for k, c in enumerate(word))
    return groups.selectExpr(f"array_compact(array({names})) AS lacks", "row_count").selectExpr(
        "array_join(lacks, ',') AS missing_columns", "size(lacks) AS missing_num", "row_count"
    )


# Reference SQL (DuckDB dialect; input tables registered as views by name).
# Each statement restates what one job returns; the tests compare the job with it.


def _unpivot(table: str, columns: str) -> str:
    """Each value of the columns whose names match a regular expression, as text, with its column."""
    return (
        f"SELECT '{table}' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS('^({columns})$')::VARCHAR FROM {table}) "
        "ON COLUMNS(*) INTO NAME column_name VALUE value)"
    )


# The types of member_tags_wide repeat every four columns, which are numbered at the end of their names.
_TAG = "tag_.*_[0-9]({})"
_INT_TAG = _TAG.format("[02468][048]|[13579][26]")
_DOUBLE_TAG = _TAG.format("[02468][159]|[13579][37]")
_TEXT_TAG = _TAG.format("[02468][26]|[13579][048]")
_TEXTS = {
    "member_profile": "member_name|gender|mobile|email|city|ext_attrs|remark|legacy_code|pt",
    "score_rows": "name|subject",
    "word_lines": "value|file_name",
    "person_lines": "value|file_name",
    "person_json": "value|file_name",
    "member_tags_wide": _TEXT_TAG,
}
_WHOLE_NUMBERS = {
    "member_profile": "member_id|age|vip_level",
    "score_rows": "age",
    "word_lines": "line_no",
    "person_lines": "line_no",
    "person_json": "line_no",
    "member_tags_wide": f"member_id|{_INT_TAG}",
}
_DOUBLES = {"member_profile": "score", "score_rows": "score", "member_tags_wide": _DOUBLE_TAG}

JOIN_CANDIDATES_SQL = f"""
WITH v AS MATERIALIZED (SELECT DISTINCT * FROM (
  SELECT 's' AS kind, * FROM ({" UNION ALL ".join(_unpivot(*t) for t in _TEXTS.items())})
  UNION ALL SELECT 'n', * FROM ({" UNION ALL ".join(_unpivot(*t) for t in _WHOLE_NUMBERS.items())}))
), n AS (SELECT table_name, column_name, count(*) AS num FROM v GROUP BY ALL),
shared AS (
  SELECT a.table_name AS ta, a.column_name AS ca, b.table_name AS tb, b.column_name AS cb, count(*) AS num
  FROM v a JOIN v b ON a.kind = b.kind AND a.value = b.value AND a.table_name <> b.table_name GROUP BY ALL)
SELECT ta AS table_name, ca AS column_name, tb AS ref_table, cb AS ref_column, a.num::BIGINT AS distinct_num, b.num::BIGINT AS ref_distinct_num
FROM shared s JOIN n a ON a.table_name = ta AND a.column_name = ca AND a.num = s.num JOIN n b ON b.table_name = tb AND b.column_name = cb
"""

_NUMBER_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, column_name FROM (DESCRIBE {table}) WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')" for table in _WHOLE_NUMBERS
)
NUMERIC_COLUMN_SUMMARY_SQL = f"""
WITH v AS (SELECT table_name, column_name, value::DOUBLE AS x FROM (
  {" UNION ALL ".join(_unpivot(*t) for t in [*_WHOLE_NUMBERS.items(), *_DOUBLES.items()])})),
s AS (SELECT table_name, column_name, count_if(isfinite(x))::BIGINT AS value_num, count_if(NOT isfinite(x))::BIGINT AS odd_num,
  list_sort(list(x) FILTER (WHERE isfinite(x))) AS xs, avg(x) FILTER (WHERE isfinite(x)) AS mean FROM v GROUP BY ALL)
SELECT table_name, column_name, coalesce(value_num, 0) AS value_num, coalesce(odd_num, 0) AS odd_num, xs[1] AS min_value,
  xs[(value_num + 3) // 4] AS q1, xs[(value_num + 1) // 2] AS median, xs[(3 * value_num + 3) // 4] AS q3, xs[-1] AS max_value, mean AS mean_value
FROM ({_NUMBER_COLUMNS}) LEFT JOIN s USING (table_name, column_name)
"""

MISSING_PATTERNS_SQL = """
WITH m AS (SELECT list_filter([{}], lambda c: c IS NOT NULL) AS lacks FROM member_profile)
SELECT array_to_string(lacks, ',') AS missing_columns, len(lacks)::INT AS missing_num, count(*)::BIGINT AS row_count FROM m GROUP BY lacks
""".format(", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in (
    "member_id", "member_name", "gender", "age", "mobile", "email", "city", "score", "vip_level", "tags", "address",
    "ext_attrs", "remark", "legacy_code", "created_at", "updated_at", "pt",
)))
