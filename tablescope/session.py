"""Where jobs keep their own outputs and checkpoints.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; when that is
unset (a laptop, a test) the session's warehouse folder is used instead, so a
job never falls back to a machine-local temporary directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir``; only when it is unset is a folder under the
    warehouse chosen and registered, so ``DataFrame.checkpoint`` works.
    """
    value = _conf(spark, "spark.checkpoint.dir")
    if value is None:
        value = f"{warehouse_dir(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's own outputs, under the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "tablescope", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`work_dir` (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source``.

    Rerunning the job on the same source reuses it: overwriting outputs are
    replaced and streaming checkpoints resume instead of starting over. The
    package version is part of the key, so a release that changes a job's
    state layout starts from a new checkpoint.
    """
    from tablescope import __version__

    key = hashlib.sha1(f"{__version__}|{source.rstrip('/')}".encode("utf-8")).hexdigest()[:16]
    return work_dir(spark, job, key)
