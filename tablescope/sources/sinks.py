"""File writers.

Every writer takes a save mode and defaults to Spark's ``errorifexists``, so
nothing is replaced unless the caller asks for it. ``overwrite`` replaces the
target folder; Spark only removes it when the write job starts, after the plan
is built, so a job must never read from the folder it replaces:
:func:`ensure_disjoint` rejects such a pair of paths up front.
"""

from __future__ import annotations

import os
import posixpath
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _normalise(path: str) -> tuple[tuple[str, str], str]:
    parsed = urlparse(path)
    if len(parsed.scheme) > 1:  # a URI such as hdfs://nn/x or file:/x
        return (parsed.scheme.lower(), parsed.netloc), posixpath.normpath(parsed.path or "/")
    return ("file", ""), posixpath.normpath(os.path.abspath(path))


def paths_overlap(a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    (sa, pa), (sb, pb) = _normalise(a), _normalise(b)
    if sa != sb:
        return False
    return pa == pb or pa.startswith(pb.rstrip("/") + "/") or pb.startswith(pa.rstrip("/") + "/")


def ensure_disjoint(source: str, target: str) -> None:
    """Refuse to write ``target`` when it overlaps ``source``."""
    if paths_overlap(source, target):
        raise ValueError(f"target {target!r} overlaps source {source!r}; refusing to overwrite the input")


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_format(df, path, "parquet", mode)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_format(df, path, "orc", mode)


def format_lines(template: str, *cols: Column | str) -> Column:
    """One text line per row, ``template`` in ``printf`` style, e.g. ``(%s,%s)``."""
    return F.format_string(template, *cols)


def write_text(df: DataFrame, path: str, template: str | None = "(%s,%s)", mode: str = "errorifexists") -> None:
    """Write rows as text lines.

    With a ``template`` every column is substituted in order; without one
    ``df`` must already have a single string column.
    """
    lines = df.select(format_lines(template, *df.columns).alias("value")) if template else df
    lines.write.mode(mode).text(path)
