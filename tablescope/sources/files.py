"""File readers.

Thin, explicit wrappers over ``spark.read`` so that jobs name their source
format in one place. Column pruning and filter push-down are left to Catalyst:
callers select columns after reading and the scan only reads those.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``. Lines end at a line feed; a carriage return is part of the text."""
    return spark.read.text(path, lineSep="\n")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when not given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_format(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.format(fmt).load(path)


def is_missing_path_error(err: Exception) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_if_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Like :func:`read_if_exists`, but None also for a folder that a write without rows left behind."""
    try:
        return read_if_exists(spark, path, fmt)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_if_exists(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    """Read ``path`` in ``fmt``, or return None when the path does not exist.

    Only a missing path is swallowed; any other error propagates.
    """
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if is_missing_path_error(err):
            return None
        raise


def first_column(df: DataFrame, position: int = 0, name: str = "value") -> DataFrame:
    """Column ``position`` of ``df`` as a string column ``name`` (only it is read)."""
    field = df.columns[position]
    return df.select(F.col(f"`{field.replace('`', '``')}`").cast("string").alias(name))


def from_rows(spark: SparkSession, rows, schema: StructType | str | None = None) -> DataFrame:
    """Rows (tuples, dicts or a pandas frame) with a declared or inferred schema."""
    return spark.createDataFrame(rows, schema)
