"""Look up a table's data by name.

Jobs that walk a database (the fill-rate reports, row counts) learn table
names from the metastore and then need each table's rows. A *table source*
maps a name to a DataFrame:

* :class:`FolderTables` reads ``<folder>/<name>.parquet`` (or another layout);
* :class:`CatalogTables` reads ``database.name`` from the session catalog.

A name without data raises :class:`MissingTableError`, which fails the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablescope.sources.files import is_missing_path_error


class MissingTableError(RuntimeError):
    """A table named by the metastore has no data."""


class FolderTables:
    """Tables stored as files under one folder.

    ``layouts`` are format strings for the path of a table relative to
    ``folder``, tried in order; the default finds ``<folder>/<name>.parquet``
    and then a Hive-style ``<folder>/<name>/`` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fmt: str = "parquet",
        layouts: tuple[str, ...] = ("{name}.parquet", "{name}"),
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.layouts = layouts

    def paths(self, name: str) -> list[str]:
        return [f"{self.folder}/{layout.format(name=name)}" for layout in self.layouts]

    def load(self, name: str) -> DataFrame:
        for path in self.paths(name):
            try:
                return self.spark.read.format(self.fmt).load(path)
            except AnalysisException as err:
                if not is_missing_path_error(err):
                    raise
        raise MissingTableError(f"table {name!r} has no data at any of {self.paths(name)}")


class CatalogTables:
    """Tables of one database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database

    def load(self, name: str) -> DataFrame:
        qualified = f"`{self.database}`.`{name}`" if self.database else f"`{name}`"
        try:
            return self.spark.table(qualified)
        except AnalysisException as err:
            if "TABLE_OR_VIEW_NOT_FOUND" in str(err):
                raise MissingTableError(f"table {qualified} does not exist") from err
            raise
