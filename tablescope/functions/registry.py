"""Functions callable by name from SQL text.

The scalar functions are registered as SQL functions whose bodies are native
expressions, so ``toup(name)`` in SQL compiles to the same plan as
:func:`tablescope.functions.strings.to_upper`. Aggregates have no native
registration path in PySpark; they are registered as Arrow grouped-aggregate
UDFs (see :mod:`tablescope.functions.udaf`), while the DataFrame jobs use the
built-in equivalents.

User-supplied functions go through :func:`register_scalar` and
:func:`register_table_function`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablescope.functions.text import explode_pairs_sql, split_tokens_sql
from tablescope.functions.udaf import Average, RowCount, register_aggregator
from tablescope.operators.relational import sql_string

# Default suffix appended by ``sparkudf``.
DEFAULT_SUFFIX = "_ok"


def register_upper(spark: SparkSession, name: str = "toup") -> None:
    """``name(s)``: full Unicode upper case; NULL gives ``''``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        "RETURN upper(coalesce(s, ''))"
    )


def register_suffix(spark: SparkSession, suffix: str = DEFAULT_SUFFIX, name: str = "sparkudf") -> None:
    """``name(s)``: ``s`` followed by ``suffix``; NULL stays NULL."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN concat(s, {sql_string(suffix)})"
    )


def register_split_rows(spark: SparkSession, name: str = "split_rows") -> None:
    """``name(s, pattern)``: table function, one ``(pos, word)`` row per piece of
    ``s`` split on the regular expression ``pattern`` (trailing empty pieces
    dropped; NULL gives no rows)."""
    body = split_tokens_sql("s", "pattern")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, pattern STRING) "
        f"RETURNS TABLE (pos INT, word STRING) RETURN SELECT posexplode({body})"
    )


def register_kv_pairs(spark: SparkSession, name: str = "kv_pairs") -> None:
    """``name(s)``: table function, one ``(col1, col2)`` row per ``k:v`` pair of ``s``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        f"RETURNS TABLE (col1 STRING, col2 STRING) RETURN SELECT inline({explode_pairs_sql('s')})"
    )


def register_builtin_functions(spark: SparkSession, suffix: str = DEFAULT_SUFFIX) -> None:
    """Register ``toup``, ``sparkudf``, ``StringCount``, ``sparkudaf``,
    ``split_rows`` and ``kv_pairs``."""
    register_upper(spark)
    register_suffix(spark, suffix)
    register_aggregator(spark, "StringCount", RowCount())
    register_aggregator(spark, "sparkudaf", Average())
    register_split_rows(spark)
    register_kv_pairs(spark)


def register_scalar(spark: SparkSession, name: str, fn, return_type: str = "string", vectorized: bool = True):
    """Register a user's Python function for SQL as ``name``.

    With ``vectorized`` the function receives and returns ``pandas.Series``
    (an Arrow-batched UDF); otherwise it is called once per row.
    """
    from pyspark.sql import functions as F

    udf = F.pandas_udf(fn, return_type) if vectorized else F.udf(fn, return_type)
    return spark.udf.register(name, udf)


def register_table_function(spark: SparkSession, name: str, handler=None, *, sql: str | None = None) -> None:
    """Register a user's table function under ``name``.

    Either ``handler`` is a Python UDTF (a class decorated with ``udtf`` or
    ``arrow_udtf``), or ``sql`` is the text of a SQL table function:
    ``"(s STRING) RETURNS TABLE (word STRING) RETURN SELECT ..."``.
    """
    if (handler is None) == (sql is None):
        raise ValueError("give exactly one of handler or sql")
    if handler is not None:
        spark.udtf.register(name, handler)
    else:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{sql}")
