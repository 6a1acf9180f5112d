"""Results of streaming aggregates, kept as a log of changed keys.

Every micro-batch adds one partition with the keys that it changed and their new values.
Spark puts a partition in place with a single rename, so readers see a batch either whole or
not at all, and a batch that is repeated after a stop finds its partition there and leaves it. Once
the changes have grown as large as the last full state, a new one is written, so
reading costs about one scan of the state and each change is rewritten a few times at
most. Partitions older than the newest full state are history that may be removed at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablescope.operators.relational import col
from tablescope.sources.files import read_if_written


def _part(path: str, kind: str) -> str:
    return f"{path.rstrip('/')}/{kind}"


def _put(rows: DataFrame, folder: str, batch: int) -> None:
    tagged = rows.withColumn("batch", F.lit(batch).cast("bigint"))
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)


def _since_state(spark: SparkSession, path: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest full state, and the changes made after it."""
    state, changes = (read_if_written(spark, _part(path, kind)) for kind in ("state", "changes"))
    if state is None:
        return None, changes
    newest = state.agg(F.max("batch")).first()[0]
    return state.where(F.col("batch") == newest), changes.where(F.col("batch") > newest)


def read_results(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """The current value of every key under ``path``; null is a key like any other.

    Without any result yet, an empty table of ``schema`` if that is given.
    """
    state, changes = _since_state(spark, path)
    if changes is None:
        if schema is None:
            raise FileNotFoundError(f"no results at {path}")
        return spark.createDataFrame([], schema)
    rows = changes if state is None else state.unionByName(changes)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    newest = rows.groupBy(*map(col, keys)).agg(F.max_by(F.struct(*map(col, values)), "batch").alias("_newest"))
    return newest.select(*map(col, keys), "_newest.*").select(*(col(c) for c in rows.columns if c != "batch"))


def write_changes(path: str, keys: Sequence[str], prepare: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's changed keys to the log at ``path``.

    ``prepare`` turns a batch into result rows first, one per key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if read_if_written(spark, f"{_part(path, 'changes')}/batch={batch_id}") is None:
            _put(prepare(batch) if prepare else batch, _part(path, "changes"), batch_id)
        state, changes = _since_state(spark, path)
        if changes is not None and changes.count() > (state.count() if state is not None else 0) and batch_id:
            _put(read_results(spark, path, keys), _part(path, "state"), batch_id)

    return write
